"""Keys with high join fan-out are distributed across tasks. Inputs are materialized to prevent constant folding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sheetmill.operators import joins, search
from sheetmill.operators.partitioning import SPREAD_SMALL_INPUTS
from sheetmill.plans import get_named_queries
from sheetmill.scratch import materialize
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import write_tables
from tests.support.rows import book, line, rate

QUERIES = get_named_queries()


@pytest.fixture(autouse=True, params=["-1", "10MB"], ids=["shuffled", "broadcast"])
def unspread_input(request, settings):
    """Treat the side with more rows as a large input, whether or not the other side can be broadcast."""
    settings(
        {
            SPREAD_SMALL_INPUTS: "false",
            "spark.sql.autoBroadcastJoinThreshold": request.param,
        }
    )


def assert_no_skew(df, expected_count: int, *key_columns: str) -> None:
    partition_counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_counts)
        == df.select(*key_columns).distinct().count()
        == expected_count
        > 3 * max(partition_counts)
    )


@pytest.mark.parametrize(("name", "lines", "rates"), [("null_key_matches", 30, 30_000)])
def test_pricing_many_to_many_key_avoids_skew(spark, tmp_path, name, lines, rates):
    folder = write_tables(
        tmp_path,
        plan_books=[book(1, 1)],
        plan_lines=[
            line(1, row, "dev", {"1": "8"}, market="NA") for row in range(lines)
        ],
        rate_lines=[rate(1, row, "dev", "10", market="NA") for row in range(rates)],
    )
    assert_no_skew(QUERIES[name](spark, folder), lines * rates, "row_idx", "rate_row")


def test_fan_out_join_distributes_hot_key_mixed_with_regular_keys(spark):
    lines = materialize(
        spark.range(4_100, numPartitions=1).selectExpr(
            "IF(id < 4000, NULL, id) AS key", "id"
        ),
        "lines",
    )
    rate_card = materialize(
        spark.range(5_050, numPartitions=1).selectExpr(
            "IF(id < 5000, NULL, id - 1000) AS key"
        ),
        "card",
    )
    partition_counts = (
        joins.fan_out_join(lines, rate_card, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 4_000 * 5_000 + 100 > 10 * max_partition_rows


def test_small_rate_card_without_hot_keys_is_broadcast_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10MB"})
    rate_card = materialize(spark.range(100).selectExpr("id % 50 AS key"), "card")
    # Evaluating any line raises, which proves that building the join does not count the lines.
    lines = spark.range(10**12).selectExpr("bigint(raise_error('read')) AS key")
    plan = (
        joins.fan_out_join(lines, rate_card, ["key"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_queries_sharing_long_posting_list_avoid_skew(spark):
    terms_expr = "explode(concat(array('common'), transform(sequence(0, 199), n -> 'word' || n))) AS term"
    postings = materialize(
        spark.range(3000).selectExpr(
            "1L AS patient_id", terms_expr, "id AS doc_id", "1L AS tf"
        ),
        "lists",
    )
    queries = materialize(
        spark.range(200).selectExpr("1L AS patient_id", "'common word' || id AS query"),
        "asked",
    )
    assert_no_skew(
        search._find_candidates(search._explode_query_terms(queries), postings),
        200 * 3000,
        "query",
        "doc_id",
    )


def test_null_foreign_keys_are_unmatched_and_avoid_skew(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = materialize(
        spark.range(4000).selectExpr(
            "id", "IF(id = 7, bigint(hash(1L)), NULL) AS parent"
        ),
        "rows",
    )
    lookup_df = spark.range(50).selectExpr("bigint(hash(id)) AS parent", "id AS found")
    joined_df = joins.lookup_join(df, lookup_df, "parent", "id")
    assert_no_skew(joined_df, 4000, "id")
    assert_rows_equal(
        joined_df.filter("found IS NOT NULL OR parent IS NOT NULL").drop("parent"),
        [(7, 1)],
    )
