"""Round-trip tests for the token store and its perfect hash index."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from blotter.llm import queries
from blotter.llm.perfect_hash import hash_to_bucket, find_pilots, hash_to_slot
from blotter.llm.token_store import TokenStore, write_token_store
from blotter.llm.tokenizing import Encoder
from tests.llm.samples import (
    make_edge_case_documents,
    documents,
    generate_text,
    read_sample_rows,
)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 17, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    hashes = np.random.default_rng(n_keys).integers(0, 1 << 64, n_keys, np.uint64)
    slots = hash_to_slot(
        hashes, find_pilots(hashes)[hash_to_bucket(hashes, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_find_pilots_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([4, 4], np.uint64))


def test_sample_documents_round_trip_in_id_order(spark, small_data, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(small_data, "documents", "doc_id", "text")
    ):
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, small_data).collect()))
        == expected
    )


def test_rows_with_null_or_duplicate_ids_round_trip(spark, tmp_path, plain_ids):
    rows = [
        (1, "one"),
        (2, "first of three"),
        (2, "second"),
        (2, "second"),
        (None, "no id"),
        (None, None),
        (3, "end"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = sorted(
        queries.stored_token_ids(spark, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )

    encoded = [
        (doc_id, np.array([*plain_ids(text), 0], "<u4")) for doc_id, text in rows
    ]
    expected = Counter((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in result) == expected
    )
    assert [row.start for row in result] == [
        0,
        *(row.start + row.n_tokens for row in result[:-1]),
    ]


def test_edge_case_rows_round_trip_and_shards_contain_only_token_ids(
    spark, tmp_path, vocabulary, plain_ids
):
    rows = [
        *make_edge_case_documents(),
        *[(doc_id, generate_text(doc_id, 30)) for doc_id in range(200, 0, -2)],
    ]
    path = tmp_path / "a 100% store"
    write_token_store(documents(spark, rows), str(path), vocabulary, keys_per_part=16)
    store = TokenStore.open(spark, str(path))

    scanned = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4")))
        for row in store.scan(spark).sort("start").collect()
    ]
    assert Counter(scanned) == Counter(
        (doc_id, (*plain_ids(text), 0)) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in scanned] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    shard_bytes = b"".join(
        file.read_bytes() for file in sorted(path.glob("tokens/*.bin"))
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token for _, ids in scanned for token in ids
    ]

    first_match_by_id = dict(reversed(scanned[:-2]))
    assert {
        doc_id: tuple(store.get(doc_id)) for doc_id in first_match_by_id
    } == first_match_by_id
    assert all(store.get(missing_id) is None for missing_id in range(-3, 200, 2))
    keys_df = documents(spark, [(2, ""), (2, ""), (3, ""), (None, "")])
    assert [row.doc_id for row in store.lookup(keys_df).collect()] == [2, 2]


def test_failed_task_attempt_leaves_no_orphan_shards(
    spark, tmp_path, vocabulary, plain_ids, monkeypatch
):
    original_encode = Encoder.encode

    def fail_on_first_attempt(encoder, texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")
        return original_encode(encoder, texts)

    monkeypatch.setattr(Encoder, "encode", fail_on_first_attempt)
    store = write_token_store(
        documents(spark, [(1, "only text")]), str(tmp_path / "store"), vocabulary
    )
    assert store.get(1).tolist() == [*plain_ids("only text"), 0]
    assert len(list(tmp_path.glob("store/tokens/*.bin"))) == 1


def test_empty_input_creates_empty_store_and_overwrite_is_rejected(
    spark, tmp_path, vocabulary
):
    store = write_token_store(documents(spark, []), str(tmp_path), vocabulary)
    assert store.get(0) is None
    assert store.scan(spark).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, [(1, "late")]), str(tmp_path), vocabulary)
