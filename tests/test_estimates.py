"""Tests that sketches stay within their error bounds and that models generalize to held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from sheetmill.layout import DEFAULT_LAYOUT, RESERVED_HEADERS
from sheetmill.models import plan_shapes
from sheetmill.models.document_types import predict_document_types
from sheetmill.models.header_aliases import apply_proposed_aliases, propose_aliases
from sheetmill.models.plan_shapes import cluster_plan_shapes
from sheetmill.models.rates import estimate_rates
from sheetmill.models.search_ranking import (
    FETCH_WINDOW_SECONDS,
    mark_fetched,
    ranking_examples,
    rerank_hits,
)
from sheetmill.operators import plan_audits, validation
from sheetmill.operators.documents import get_accepted_uploads
from sheetmill.plans import inputs, models, sql
from sheetmill.plans.plan_audits import approx_key_cardinality
from sheetmill.plans.rate_audits import approx_rate_quantiles
from sheetmill.sources.tables import read_table
from tests.support.compare import assert_rows_equal, connect_duckdb, collect_rows

HISTORICAL_HITS_SQL = f"""
WITH {sql.UPLOADS_CTE}, {sql.REQUESTS_CTE}, offered AS (
    SELECT request_id, u.doc_id, list_distinct({sql.tokens("q")}) AS terms, {sql.tokens("text")} AS words
    FROM requests r JOIN uploads u ON u.patient_id = r.patient_id AND created_at <= requested_at
    WHERE route = 'search' AND status = 'accepted' AND NOT EXISTS (
        FROM uploads n WHERE n.doc_id = u.doc_id AND n.status = 'accepted' AND n.created_at <= r.requested_at
        AND (n.created_at, n.upload_id) > (u.created_at, u.upload_id))
)
SELECT request_id, row_number() OVER (
    PARTITION BY request_id ORDER BY len([word FOR word IN words IF word IN terms]) DESC, doc_id) AS position, doc_id
FROM offered WHERE len(terms) > 0 AND list_has_all(words, terms) QUALIFY position <= 10
"""


def assert_deciles(row: tuple, rates: list[float]) -> None:
    count, min_rate, *deciles, max_rate = row
    assert (count, min_rate, max_rate) == (len(rates), min(rates), max(rates))
    for quantile, value in zip((0.1, 0.5, 0.9), deciles):
        assert value in rates
        assert (
            np.mean(np.array(rates) < value) <= quantile + 0.01
            and np.mean(np.array(rates) <= value) >= quantile - 0.01
        )


def test_rate_quantiles(spark, odd_folder):
    rates_sql = f"WITH {sql.RATE_CARD_CTE} SELECT {sql.KEYS}, list(rate) FROM card WHERE rate IS NOT NULL GROUP BY ALL"
    expected = {
        row[:3]: row[3] for row in connect_duckdb(odd_folder).sql(rates_sql).fetchall()
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(approx_rate_quantiles(spark, odd_folder))
    }
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert_deciles(row, expected[key])


def test_small_cardinalities_are_exact(spark, odd_folder):
    expected_sql = f"""
    WITH {sql.PLAN_ENTRIES_CTE}
    SELECT if(grouping(market_region) = 1, 'all', 'market'), market_region, count(DISTINCT (workbook_id, row_idx)),
           count(DISTINCT role), count(DISTINCT staff_name), count(DISTINCT workbook_id)
    FROM entries GROUP BY ROLLUP (market_region)"""
    assert_rows_equal(
        approx_key_cardinality(spark, odd_folder),
        connect_duckdb(odd_folder).sql(expected_sql).fetchall(),
    )


def test_large_cardinalities_are_within_tolerance(spark):
    lines_df = spark.range(300_000).selectExpr(
        "id DIV 3 AS workbook_id",
        "string(id % 2) AS market_region",
        "string(id % 9000) AS role",
        "string(id) AS staff_name",
        "array(struct('1' AS week, '8' AS cell)) AS weeks",
    )
    overall = (
        plan_audits.estimate_market_cardinalities(lines_df)
        .filter("scope = 'all'")
        .first()
    )
    assert overall[2:] == pytest.approx((300_000, 9_000, 300_000, 100_000), rel=0.05)


def test_rate_estimates_halve_median_baseline_error(spark, medium_folder):
    result = estimate_rates(inputs.card(spark, medium_folder))
    labeled = np.array(
        [row[2:] for row in collect_rows(result.predictions) if row[2] is not None]
    )
    error = np.median(abs(labeled[:, 0] - labeled[:, 1]))
    assert error <= np.median(abs(labeled[:, 0] - np.median(labeled[:, 0]))) / 2
    assert result.metrics["median_absolute_error"] == pytest.approx(error, rel=0.02)


def test_rate_estimates_have_no_leakage_from_own_workbook(spark, odd_folder):
    card_df = inputs.card(spark, odd_folder)
    before = collect_rows(estimate_rates(card_df).predictions.drop("rate"))
    perturbed_df = card_df.withColumn(
        "rate", expr("IF(workbook_id = 5, '1e300', rate)")
    ).repartition(5)
    after = collect_rows(estimate_rates(perturbed_df).predictions.drop("rate"))
    assert len(before) == card_df.count() and all(
        0 < row[2] < math.inf for row in before + after
    )
    assert sorted(row for row in before if row[0] == 5) == sorted(
        row for row in after if row[0] == 5
    )


def test_plan_phase_shares_match_sql(spark, odd_folder):
    share_exprs = ", ".join(
        f"coalesce(sum(hours) FILTER (4 * week_pos // length = {phase}), 0) / sum(hours)"
        for phase in range(4)
    )
    expected_sql = f"""
    WITH {sql.PLAN_ENTRIES_CTE} SELECT workbook_id, {share_exprs}
    FROM entries JOIN (SELECT workbook_id, row_idx, len(weeks) AS length FROM lines) USING (workbook_id, row_idx)
    WHERE hours > 0 GROUP BY workbook_id"""
    assert_rows_equal(
        models.plan_shape_clusters(spark, odd_folder).drop("cluster"),
        connect_duckdb(odd_folder).sql(expected_sql).fetchall(),
    )


def test_plan_clusters_are_compact_and_deterministic(spark, medium_folder):
    lines_df = read_table(spark, medium_folder, "plan_lines")
    rows = np.array(sorted(collect_rows(cluster_plan_shapes(lines_df))))
    points = rows[:, 1:5]
    clusters = rows[:, 5].astype(int)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
        )
        >= 0.98
    )
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert [
        row[5]
        for row in sorted(collect_rows(cluster_plan_shapes(lines_df.repartition(7))))
    ] == list(clusters)


def test_no_empty_clusters_for_nearly_identical_plans(spark):
    cells_expr = "array(string(1000 + id % 4), '1000', '1000', '1000')"
    lines_df = spark.range(120).selectExpr(
        "id AS workbook_id",
        f"transform({cells_expr}, cell -> struct('1' AS week, cell)) AS weeks",
    )
    assert_rows_equal(
        cluster_plan_shapes(lines_df).select("workbook_id", "cluster"),
        [(workbook_id, 3 - workbook_id % 4) for workbook_id in range(120)],
    )


def test_centroid_refinement_iterates_until_convergence(spark):
    points_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS units_0", *(f"0L AS units_{n}" for n in (1, 2, 3))
    )
    initial_centroids = [[float(start), 0.0, 0.0, 0.0] for start in range(4)]
    converged = [
        centroid[0]
        for centroid in plan_shapes._refine_centroids(points_df, initial_centroids, 4)
    ]
    assert converged == pytest.approx([24.5, 74.5, 124.5, 174.5], abs=2.5)


def test_document_type_model_beats_majority_baseline(spark, medium_folder):
    rows = collect_rows(models.document_type_model(spark, medium_folder))
    indexed_docs_sql = f"""
    WITH {sql.POSTINGS_CTE} SELECT doc_id, {sql.label("doc_type")} FROM catalog SEMI JOIN postings USING (doc_id)"""
    assert_rows_equal(
        [row[:2] for row in rows],
        connect_duckdb(medium_folder).sql(indexed_docs_sql).fetchall(),
    )
    label_counts = Counter(label for _, label, _ in rows if label)
    assert {predicted for _, _, predicted in rows} <= set(label_counts)
    assert (
        sum(label == predicted for _, label, predicted in rows) / label_counts.total()
        > max(label_counts.values()) / label_counts.total() + 0.5
    )


def test_document_type_prediction_has_no_label_leakage(spark):
    def predict(*rows: tuple) -> dict:
        texts_df = spark.createDataFrame(
            rows, "doc_id int, doc_type string, text string"
        )
        return {
            row.doc_id: row.predicted_type
            for row in predict_document_types(texts_df).predictions.collect()
        }

    assert predict(
        (0, "unique", "odd words"), (1, None, "odd words"), (2, "lab", "?!")
    ) == {0: None, 1: "unique"}
    lab_docs = [(doc_id, "lab", f"glucose {doc_id}") for doc_id in range(1, 20)]
    assert set(predict((0, "unique", "odd words " * 50), *lab_docs).values()) == {"lab"}


def test_renamed_headers_are_proposed_as_aliases(spark, medium_folder):
    rename_map = (
        "map('Department', 'Practice Area', 'Role', 'Position', 'Market', 'Geo')"
    )
    rename_expr = f"IF(row_idx = 29 AND workbook_id % 4 = 0, transform(cells, cell -> nvl({rename_map}[cell], cell)), cells)"
    result = propose_aliases(
        inputs.sheet_rows(spark, medium_folder).withColumn("cells", expr(rename_expr))
    )
    proposed = {
        row.header: row.standard_column
        for row in result.predictions.filter("proposed AND sheet = 'plan'").collect()
    }
    assert (
        proposed.items()
        >= {
            "practice area": "department",
            "position": "role",
            "geo": "market_region",
        }.items()
    )
    assert not {"notes", "billable?", "start date"} & set(proposed)
    assert result.metrics["accuracy_without_header"] > 0.7


def test_applying_proposed_aliases_keeps_valid_workbooks_valid(spark, medium_folder):
    # Most senders use Geo as an alias for Market, but some have both columns.
    rename_map = "CASE workbook_id % 8 WHEN 1 THEN map('Team', 'Geo') WHEN 3 THEN map() ELSE map('Market', 'Geo') END"
    rename_expr = f"IF(row_idx = 29, transform(cells, cell -> nvl(({rename_map})[cell], cell)), cells)"
    sheet_rows_df = inputs.sheet_rows(spark, medium_folder).withColumn(
        "cells", expr(rename_expr)
    )
    proposals = propose_aliases(sheet_rows_df).predictions.collect()
    assert any(row.week_like for row in proposals) and any(
        row.header == "geo" and row.would_break for row in proposals
    )
    assert not {row.standard_column for row in proposals} & set(RESERVED_HEADERS)
    valid_before, valid_after = (
        {
            row.workbook_id
            for row in validation.verdicts(sheet_rows_df, layout)
            .filter("rule IS NULL")
            .collect()
        }
        for layout in (
            DEFAULT_LAYOUT,
            apply_proposed_aliases(DEFAULT_LAYOUT, proposals),
        )
    )
    assert valid_before and valid_before <= valid_after


def test_proposed_aliases_make_most_partner_workbooks_valid(spark, medium_folder):
    partner_rows_df = read_table(spark, medium_folder, "partner_rows")
    pass_rate_before, pass_rate_after = (
        validation.verdicts(partner_rows_df, layout)
        .selectExpr("avg(int(rule IS NULL))")
        .first()[0]
        for layout in (
            DEFAULT_LAYOUT,
            apply_proposed_aliases(
                DEFAULT_LAYOUT, models.partner_aliases(spark, medium_folder).collect()
            ),
        )
    )
    assert pass_rate_before < 0.1 and pass_rate_after > 0.7


def test_fetches_are_attributed_to_preceding_searches_within_window(spark):
    rng = random.Random(2)
    offsets = [
        0,
        1,
        FETCH_WINDOW_SECONDS - 1,
        FETCH_WINDOW_SECONDS,
        FETCH_WINDOW_SECONDS + 1,
        2 * FETCH_WINDOW_SECONDS,
        5 * FETCH_WINDOW_SECONDS,
    ]
    hits, fetches = (
        [
            (request_id, rng.randrange(3), rng.randrange(20), rng.choice(offsets))
            for request_id in range(150)
        ]
        for _ in range(2)
    )

    def make_requests_df(rows: list[tuple]):
        df = spark.createDataFrame(
            rows, "request_id int, caller_id int, doc_id int, offset int"
        )
        return df.withColumn(
            "requested_at",
            expr("timestampadd(SECOND, offset, TIMESTAMP_NTZ '2024-01-01 00:00:00')"),
        )

    labeled_df = mark_fetched(
        make_requests_df(hits),
        make_requests_df(fetches).withColumn("route", lit("document")),
    )
    expected = [
        (
            hit[0],
            any(
                fetch[1:3] == hit[1:3]
                and 0 <= fetch[3] - hit[3] <= FETCH_WINDOW_SECONDS
                for fetch in fetches
            ),
        )
        for hit in hits
    ]
    assert_rows_equal(labeled_df.select("request_id", "fetched"), expected)


def test_reranking_preserves_hits_and_improves_reciprocal_rank(spark, medium_folder):
    uploads_df, files_df, patients_df = inputs.read_upload_tables(spark, medium_folder)
    requests_df = read_table(spark, medium_folder, "api_requests")
    result = rerank_hits(
        requests_df, get_accepted_uploads(uploads_df, files_df, patients_df), files_df
    )
    hits = connect_duckdb(medium_folder).sql(HISTORICAL_HITS_SQL).fetchall()
    ranked = collect_rows(
        result.predictions.select("request_id", "search_position", "doc_id", "position")
    )
    assert_rows_equal([row[:3] for row in ranked], hits)
    assert_rows_equal([(row[0], row[3]) for row in ranked], [hit[:2] for hit in hits])
    assert (
        result.metrics["reciprocal_rank_after"]
        > result.metrics["reciprocal_rank_before"]
    )


def test_ranking_features_are_point_in_time_correct(spark, medium_folder):
    uploads_df, files_df, patients_df = inputs.read_upload_tables(spark, medium_folder)
    accepted_df = get_accepted_uploads(uploads_df, files_df, patients_df)
    cutoff = "TIMESTAMP_NTZ '2024-07-01 00:00:00'"
    requests_df = read_table(spark, medium_folder, "api_requests").filter(
        f"requested_at < {cutoff}"
    )
    examples_at_cutoff = collect_rows(
        ranking_examples(
            requests_df, accepted_df.filter(f"created_at < {cutoff}"), files_df
        )
    )
    assert len(examples_at_cutoff) > 100
    assert_rows_equal(
        ranking_examples(requests_df, accepted_df, files_df), examples_at_cutoff
    )
