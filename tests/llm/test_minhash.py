"""Test MinHash near-duplicate clusters against brute-force pairwise Jaccard similarity."""

import re
from collections import Counter
from itertools import combinations

import pytest

from blotter.llm import minhash, queries
from blotter.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from blotter.llm.shingles import prefix_filter_shingles
from tests.llm.graphs import components_of
from tests.llm.samples import (
    make_edge_case_documents,
    documents,
    generate_text,
    reworded,
    read_sample_rows,
    table,
)


def shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        b" ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]

    def is_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        if min_size == 0 or 100 * min_size < threshold_percent * max_size:
            return False
        return (100 + threshold_percent) * len(left & right) >= threshold_percent * (
            min_size + max_size
        )

    labels = components_of(
        len(rows),
        (
            p
            for p in combinations(range(len(rows)), 2)
            if is_similar(shingle_sets[p[0]], shingle_sets[p[1]])
        ),
    )
    return Counter(
        (row[0], len(shingle_set), rows[label][0])
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def count_cluster_rows(result) -> Counter:
    return Counter(tuple(row[:3]) for row in result)


def test_sample_documents_match_brute_force(spark, medium_data):
    result = queries.near_duplicate_documents(spark, medium_data).collect()
    assert count_cluster_rows(result) == brute_force_clusters(
        read_sample_rows(medium_data, "documents", "doc_id", "text"), 3, 85
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


@pytest.mark.parametrize("crowd_size", [8, 1000])
def test_hot_buckets_chains_and_edge_cases_match_brute_force(spark, crowd_size):
    # Variants of one text lie near the similarity threshold, so anchor comparisons resolve only part of each bucket.
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    variants = [
        reworded(reworded(base_text, 3, group_seed), 1 + i % 3, 100 + i)
        for i, group_seed in enumerate([*range(12)] * 12)
    ]
    chain = [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    at_threshold = [
        " ".join(f"w{i}" for i in range(n_words)) for n_words in (22, 19, 16)
    ]
    rows = [
        *enumerate([*variants, *chain, *at_threshold, *[generate_text(3, 50)] * 80]),
        *make_edge_case_documents(),
    ]
    settings = MinHashSettings(
        shingle_words=3, threshold_percent=85, tile_bytes=20_000, crowd_size=crowd_size
    )
    assert count_cluster_rows(
        find_near_duplicates(documents(spark, rows), settings).collect()
    ) == brute_force_clusters(rows, 3, 85)


def test_templated_pages_and_near_duplicates_skip_pairwise_comparison(
    spark, monkeypatch
):
    template = generate_text(6, 150)
    base_text = generate_text(7, 150)
    pages = [f"{template} {generate_text(1000 + i, 45)}" for i in range(1500)]
    near_duplicates = [
        reworded(base_text, 1 if i % 8 == 0 else 2, i) for i in range(1500)
    ]
    below_threshold = [
        " ".join(
            f"z{i}" if 9 < n < 90 and n % 20 == i % 20 else word
            for n, word in enumerate(base_text.split())
        )
        for i in range(900)
    ]
    original_into_tiles = minhash.into_tiles
    max_left_counts = []

    def spy_into_tiles(members, *args, **kwargs):
        max_left_counts.append(
            members.filter("left")
            .groupBy("group")
            .count()
            .agg({"count": "max"})
            .first()[0]
            or 0
        )
        return original_into_tiles(members, *args, **kwargs)

    monkeypatch.setattr(minhash, "into_tiles", spy_into_tiles)
    df = documents(
        spark,
        list(
            enumerate(
                [*pages, *below_threshold, *near_duplicates, reworded(pages[5], 1, 0)]
            )
        ),
    )
    result = (
        find_near_duplicates(df, MinHashSettings(tile_bytes=100_000, crowd_size=50))
        .sort("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [*range(2400), *[2400] * 1500, 5]
    assert (
        max_left_counts[0] > 300 and max_left_counts[-1] <= 50
    ), "no crowd should be left for the full comparison"


def test_prefix_filter_keeps_shared_shingle_for_similar_sets(spark):
    texts = [
        reworded(generate_text(i % 5, 40 + i % 7), i % 4, i % 11) for i in range(150)
    ]
    prefix_rows = prefix_filter_shingles(
        table(spark, list(enumerate(texts)), "node long, text string"), 3, 70
    ).collect()
    prefixes = [
        {row.shingle for row in prefix_rows if row.node == node}
        for node in range(len(texts))
    ]
    for (left, left_prefix), (right, right_prefix) in combinations(
        zip([shingles(text, 3) for text in texts], prefixes), 2
    ):
        assert len(left_prefix) <= 0.3 * len(left) + 1
        assert left_prefix & right_prefix or 100 * len(left & right) < 70 * len(
            left | right
        )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text(4, 200)
    other_text = generate_text(5, 200)
    rows = [
        (3, text),
        (3, text),
        (7, reworded(text, 1, 0)),
        (None, text),
        (3, other_text),
        (8, None),
        (9, ""),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(3, text), (3, other_text), (8, None), (9, "")]
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 99])
def test_lsh_false_negative_rate_at_threshold_is_within_miss_probability(percent):
    settings = MinHashSettings(threshold_percent=percent)
    assert (
        1 - (percent / 100) ** settings.band_rows
    ) ** settings.n_bands <= settings.miss_probability
    assert 0 < settings.least_agreement < settings.n_hashes * percent / 100
