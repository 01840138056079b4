"""Small test corpora. All texts are synthetic."""

import random
from itertools import accumulate, product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import create_local_df

_SYLLABLES = "ka lo mi ren tu sa vel or ni pe dra ush él zo bi qua".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2)))

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key node bucket count component text_hash kept label serial tile ids shard row".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


def reworded(text: str, n_changes: int, seed: int) -> str:
    """Return the text with `n_changes` random words replaced by unique, out-of-vocabulary words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_changes):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a flat schema, adding columns whose names collide with the operators' internal ones."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    df = create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_names
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (`doc_id`, `text`) tuples."""
    return table(spark, rows, "doc_id long, text string")


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blank, short and very long texts, special characters, and duplicate rows and ids."""
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, "Solo"),
        (9004, "solo "),
        (9005, "two words"),
        (9006, generate_text(9006, 60_000)),
        (9007, "z" * 70_000),
        (9008, "naïve 漢字 \U0001f600 a\x00b <|endoftext|> it's  ÉÉ\u00a0x\r\n\n"),
        (9009, generate_text(9009, 40)),
        (9009, generate_text(9009, 40)),
        (9010, generate_text(9010, 40)),
        (9010, generate_text(9011, 40)),
        (None, generate_text(9012, 40)),
        (None, None),
        (2**62, generate_text(9013, 40)),
    ]


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
