"""Test that connected components, tiling and bucketing stay correct and bounded under key skew."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from blotter.frames import join_skewed
from blotter.llm import spreading
from blotter.llm.components import connected_components
from blotter.llm.corpus import document_key, anti_join_documents
from blotter.llm.spreading import into_tiles, assign_buckets
from tests.llm.graphs import components_of
from tests.llm.samples import documents, table


def test_components_match_brute_force_on_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(40, 90)],
        (30, 31),
        (31, 30),
        (32, 32),
    ]
    edges_df = table(spark, [*edges, (33, None)], "a long, b long").select("a", "b")
    expected = {
        node: label
        for node, label in enumerate(components_of(100, edges))
        if node != label
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    members = [(0, node, node % 3 == 0) for node in range(300)] + [
        (1, 1, True),
        (2, 1, False),
        (2, 2, False),
    ]
    df = table(spark, members, "group long, node long, left boolean").select(
        "group", "node", "left"
    )
    tiles = defaultdict(list)
    for row in into_tiles(
        df.withColumn("right", F.col("node") < 280), F.lit(1), 25
    ).collect():
        tiles[row.tile].append(row)
    pairs = Counter(
        (a.node, b.node)
        for rows in tiles.values()
        for a in rows
        if a.left
        for b in rows
        if b.right
    )
    assert pairs == Counter((a, b) for a in range(0, 300, 3) for b in range(280))
    assert max(map(len, tiles.values())) < 80


def test_hot_key_does_not_create_oversized_bucket(spark):
    df = spark.range(9000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id")
    )
    counts = [
        row["count"]
        for row in assign_buckets(df, "doc_id", bucket_bytes=20_000).counts.collect()
    ]
    assert sum(counts) == 9000
    assert max(counts) < 400


def test_aqe_splits_skewed_join_between_two_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    df = spark.range(90_000, numPartitions=6).withColumn(
        "site", (F.col("id") % 3) * F.col("id")
    )
    joined_df = join_skewed(df, df.groupBy("site").count(), "site")
    totals_df = joined_df.groupBy("site").agg(
        F.sum(F.col("count") + F.col("id")).alias("total")
    )
    result = totals_df.filter("site = 0 or total < 0")
    assert len(result.collect()) == 1
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_anti_join_filters_documents_when_keys_exceed_broadcast_limit(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(spreading, "MAX_BROADCAST_BYTES", 0)
    df = documents(spark, [(1, "gone"), (1, "stays"), (None, "gone"), (None, None)])
    filtered_df = anti_join_documents(
        df, df.filter("text = 'gone'").select(document_key(df)).select("key.*")
    )
    assert {(row.doc_id, row.text) for row in filtered_df.collect()} == {
        (1, "stays"),
        (None, None),
    }
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
