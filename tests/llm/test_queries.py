"""Test that the built-in corpus jobs handle empty tables and nulls in any non-ID column."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.llm import queries

# Maps each job to its primary input table. The job returns one output row per row of that table.
JOBS = {
    queries.near_duplicate_documents: "documents",
    queries.stored_token_ids: "documents",
    queries.packed_pieces: "documents",
    queries.contaminated_documents: "documents",
    queries.url_verdicts: "pages",
    queries.shuffled_shards: "documents",
    queries.near_duplicate_embeddings: "embeddings",
    queries.document_quality: "documents",
    queries.backoff_scores: "documents",
}
# Each table's ID column and one synthetic row of values for its other columns.
TEXT = "the quick brown fox jumps over the lazy dog and runs into the woods"
ROWS = {
    "documents": ("doc_id", {"text": TEXT, "lang": "en", "source": "web"}),
    "labels": ("doc_id", {"quality": 1}),
    "benchmark": ("item_id", {"text": TEXT, "answer": "woods"}),
    "pages": (
        "page_id",
        {"url": "http://a.test/", "html": '<link rel="canonical" href="/b">'},
    ),
    "embeddings": ("vec_id", {"embedding": [1.0, 2.0], "label": 1}),
}


def make_null_combinations(table_name: str) -> pa.Table:
    """Build a table with one row per combination of null non-ID columns, each with a unique ID."""
    id_column, row = ROWS[table_name]
    combinations = product(*[(value, None) for value in row.values()])
    return pa.Table.from_pylist(
        [
            {id_column: i, **dict(zip(row, values))}
            for i, values in enumerate(combinations)
        ]
    )


@pytest.mark.parametrize("n_rows", [0, None], ids=["empty", "nulls"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_returns_one_row_per_input_row(spark, tmp_path, job, n_rows):
    tables = {name: make_null_combinations(name)[:n_rows] for name in ROWS}
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    result = job(spark, str(tmp_path)).collect()
    assert sorted(row[0] for row in result) == tables[JOBS[job]].column(0).to_pylist()
