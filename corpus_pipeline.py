"""From raw documents to packed training sequences: quality filter, near-duplicate removal, decontamination, packing.

Each stage takes a session, the previous stage's output and the data folder. All but the last filter the documents
and leave their columns unchanged. See each stage's operator for how it handles nulls, empty or long texts,
duplicate rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter.frames import spread
from blotter.llm.corpus import read_corpus_table
from blotter.llm.decontamination import drop_contaminated
from blotter.llm.minhash import drop_near_duplicates
from blotter.llm.packing import list_pieces, pack_documents
from blotter.llm.quality import drop_low_quality
from blotter.llm.queries import PACKING_END_ID
from blotter.llm.tokenizing import Vocabulary
from blotter.session import build_session
from blotter.workspace import materialize

# Rows are sent to Python in Arrow batches, and an executor holds several off-heap copies per core.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table."""
    _set_default_batch_size(spark)
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per group whose five-word shingles overlap by 80% or more."""
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    _set_default_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens. Return one row per piece, with its position and `ids`."""
    _set_default_batch_size(spark)
    return list_pieces(pack_documents(docs, Vocabulary.load(), PACKING_END_ID))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, spread(docs), sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("result", help="a new folder for the packed pieces as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.result)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if it is unset. It is not restored, because stage outputs are evaluated lazily."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


if __name__ == "__main__":
    main()
