"""Tests for segment metrics: correctness on ties and edge cases, and shuffle volume."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.operators.comparison import SEGMENT_FIELDS, segment_metrics
from blotter.operators.curves import count_labels_by_score
from blotter.plans import evaluation, evaluation_sql
from tests.comparing import assert_tables_equal, run_sql
from tests.samples import incident, write_table
from tests.shuffles import counting_shuffles

N_ROWS = 60_000


def make_scores_df(spark, score_expr: str):
    ids_df = spark.range(0, N_ROWS, 1, 4)
    return ids_df.selectExpr(
        "'a' run_id", "id incident_id", "int(id % 2) label", f"{score_expr} score"
    )


def make_incidents_df(spark):
    segment_exprs = [
        f"string(id % {cardinality}) {name}"
        for name, cardinality in zip(SEGMENT_FIELDS, (5, 7, 3))
    ]
    return spark.range(N_ROWS).selectExpr("id incident_id", *segment_exprs)


@pytest.mark.parametrize("share_tied", [0, 0.5, 1])
def test_metrics_match_reference_sql_with_ties_nulls_and_duplicates(
    spark, tmp_path, share_tied
):
    rng = random.Random(0)
    incidents = [
        incident(
            incident_id,
            **{name: rng.choice([None, "", "A", "a"]) for name in SEGMENT_FIELDS},
        )
        for incident_id in [*range(50), 0, None]
    ]
    score_rows = [
        {
            "run_id": rng.choice("ab"),
            "incident_id": rng.choice([*range(55), None]),
            "true_label": rng.choice([0, 0, 1, 1, 2, None]),
            "score": (
                rng.choice([0.0, -0.0, 0.5, 1.0, None])
                if rng.random() < share_tied
                else rng.random()
            ),
        }
        for _ in range(2000)
    ]
    write_table(tmp_path, "incidents", incidents)
    data_dir = write_table(
        tmp_path,
        "holdout_scores",
        [*score_rows, *[row | {"true_label": 1} for row in score_rows[:200]]],
    )
    assert_tables_equal(
        evaluation.metrics_by_segment(spark, data_dir),
        run_sql(evaluation_sql.METRICS_BY_SEGMENT, data_dir),
    )


@pytest.mark.parametrize(
    ("score", "limit"), [(f"id / {N_ROWS}", 1.1), ("id % 101 / 100", 0.2)]
)
def test_shuffles_scores_once_for_all_fields_and_preaggregates_ties(
    spark, score, limit
):
    with counting_shuffles(spark) as shuffle_stats:
        segments = segment_metrics(
            make_scores_df(spark, score), F.broadcast(make_incidents_df(spark))
        ).collect()
    assert sum(row.n_rows for row in segments) == len(SEGMENT_FIELDS) * N_ROWS
    assert 0 < shuffle_stats.n_rows < limit * N_ROWS


def test_hot_score_does_not_skew_partitions(spark):
    scores_df = make_scores_df(spark, f"if(id % 4 = 0, 0.25, id / {N_ROWS})")
    label_counts_df = count_labels_by_score(
        scores_df.join(make_incidents_df(spark), "incident_id"),
        ["run_id"],
        SEGMENT_FIELDS,
    )
    partition_sizes = [
        size
        for _, size in label_counts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.5 * sum(
        partition_sizes
    ) / len(partition_sizes)
