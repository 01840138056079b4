"""Helpers for reading corpus tables and joining per-document results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.spreading import broadcast_if_small
from blotter.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages`, `conversations` or `embeddings` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def document_key(documents: DataFrame) -> Column:
    """Build the join key struct (`doc_id`, `text_hash`), which distinguishes documents with duplicate or null ids."""
    text_hash = F.xxhash64(documents["text"].cast("string"))
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("key")


def semi_join_documents(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` and `text_hash` appear in `results`, preserving all columns."""
    return _join_on_document_key(documents, results, "semi")


def anti_join_documents(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` and `text_hash` do not appear in `results`, preserving all columns."""
    return _join_on_document_key(documents, results, "anti")


def _join_on_document_key(
    documents: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    keys = broadcast_if_small(results.select("doc_id", "text_hash").distinct())
    return documents.join(
        keys,
        document_key(documents) == F.struct(keys["doc_id"], keys["text_hash"]),
        how,
    )
