"""Property-based pricing tests that compare results on generated plans with a pure Python reference."""

from __future__ import annotations

import math

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from sheetmill.functions.cells import decimals, number, strip_whitespace
from sheetmill.operators import billing, pricing
from sheetmill.operators.wide import normalize_wide_plan
from sheetmill.plans import inputs
from tests.support.compare import assert_rows_equal

# Each example runs several Spark jobs, so use a few large examples.
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

CELLS = st.one_of(
    st.integers(-3, 40).map(str), st.text("0123456789.eE+- \tdfx,", max_size=4)
)
KEYS = st.tuples(
    st.integers(1, 2),
    st.sampled_from(["US", "NA", None]),
    st.just("Tech"),
    st.sampled_from(["a", "A"]),
)


def python_number(text: str) -> float | None:
    try:
        return value if math.isfinite(value := float(text)) else None
    except ValueError:
        return None


@few_examples
@given(st.lists(CELLS, min_size=150, max_size=200))
def test_number_parsing_matches_python(spark, texts):
    cells = spark.createDataFrame([(text,) for text in texts], "cell string")
    parsed_df = cells.select(
        "cell", number("cell"), decimals(array("cell"))[0].alias("in_array")
    )
    assert_rows_equal(
        parsed_df, [(text, python_number(text), python_number(text)) for text in texts]
    )


@few_examples
@given(
    st.lists(st.tuples(KEYS, st.lists(CELLS, max_size=5)), min_size=15, max_size=25),
    st.lists(st.tuples(KEYS, CELLS), min_size=8, max_size=15),
)
def test_entries_are_priced_once_per_matching_rate_and_totals_reconcile(
    spark, plan_data, rate_data
):
    def keys_match(left: tuple, right: tuple) -> bool:
        return all(a == b or {a, b} == {"NA", None} for a, b in zip(left, right))

    expected = [
        (key[0], row, week_pos, None if rate is None else hours * rate)
        for row, (key, cells) in enumerate(plan_data)
        for week_pos, hours in enumerate(map(python_number, cells))
        if hours
        for rate in [
            python_number(text)
            for rate_key, text in rate_data
            if keys_match(key, rate_key)
        ]
        or [None]
    ]
    key_schema = "workbook_id int, market_region string, department string, role string"
    plan_lines = [
        (*key, row, [("1", cell) for cell in cells])
        for row, (key, cells) in enumerate(plan_data)
    ]
    rate_lines = [
        (*key, row, None, text, None) for row, (key, text) in enumerate(rate_data)
    ]
    line_schema = (
        f"{key_schema}, row_idx int, weeks array<struct<week string, cell string>>"
    )
    rate_schema = (
        f"{key_schema}, rate_row int, level string, rate string, cost_rate string"
    )
    lines = pricing.clean_lines(
        spark.createDataFrame(plan_lines, line_schema).coalesce(2)
    )
    rate_card = pricing.card_rows(
        spark.createDataFrame(rate_lines, rate_schema).coalesce(2)
    )
    assert_rows_equal(
        pricing.price(lines, rate_card).select(
            "workbook_id", "row_idx", "week_pos", "total_fees"
        ),
        expected,
    )

    fees_by_book = {
        book: [row[3] for row in expected if row[0] == book] for book, *_ in expected
    }
    totals = [
        (book, len(fees), fees.count(None), math.fsum(filter(None, fees)))
        for book, fees in fees_by_book.items()
    ]
    assert_rows_equal(
        billing.compute_workbook_totals(lines, rate_card).drop("total_hours"), totals
    )


def test_strips_all_unicode_whitespace_and_preserves_other_characters(spark):
    # Python also treats the four ASCII information separators as whitespace; Unicode does not.
    whitespace = "".join(
        filter(str.isspace, map(chr, [*range(0x1C), *range(0x20, 0x10000)]))
    )
    inner = "\N{ZERO WIDTH SPACE} a \x1f"
    assert (
        spark.range(1)
        .select(strip_whitespace(lit(whitespace + inner + whitespace)))
        .first()[0]
        == inner
    )


def test_pricing_preserves_passthrough_columns(spark, odd_folder):
    columns = pricing.price(*inputs.read_lines_and_card(spark, odd_folder)).columns
    assert {"notes", "staff_name", "stated_fees", "cost_rate_x", "cost_rate"} <= set(
        columns
    )


def test_compact_weeks_unpivot_to_the_same_rows(spark):
    # Synthetic labels and cells cover values that could corrupt a delimited string.
    weeks = [
        [
            ("1", None),
            ("02", " 8\n"),
            ("02", ""),
            ("", "1e1"),
            ("5", "off"),
            ("6", "-2"),
            ("7", None),
        ],
        [("1", "4;4"), ("2", "3")],
        [("a;b", "1"), ("2", "3")],
        [(None, "1"), None, ("3", "2")],
        [],
        None,
    ]
    lines = spark.createDataFrame(
        enumerate(weeks), "row_idx int, weeks array<struct<week string, cell string>>"
    )
    expected = [
        (0, 1, "02", 8.0),
        (0, 3, "", 10.0),
        (0, 5, "6", -2.0),
        (1, 1, "2", 3.0),
        (2, 0, "a;b", 1.0),
    ]
    expected += [(2, 1, "2", 3.0), (3, 0, None, 1.0), (3, 2, "3", 2.0)]
    for df in (lines, pricing.compact_weeks(lines)):
        assert_rows_equal(pricing.unpivot_hours(df), expected)


def test_lines_shuffled_for_rate_card_join_use_compact_weeks(
    spark, odd_folder, large_input
):
    books = inputs.metadata(spark, odd_folder).select(
        "workbook_id", *pricing.METADATA_COLUMNS
    )
    rated_df = pricing.rate_lines_with_metadata(
        *inputs.read_lines_and_card(spark, odd_folder), books
    )
    assert not rated_df.filter("weeks.entries IS NULL AND weeks.cells <> ''").isEmpty()


def test_week_columns_are_packed_into_compact_weeks(spark):
    keys = "'US' AS Market, 'Tech' AS Department, 'dev' AS Role"
    lines = normalize_wide_plan(
        spark.sql(
            f"SELECT {keys}, '4;4' AS `1`, int(NULL) AS `2`, 1.5D AS `03`, '' AS `4`, 2 AS `5`"
        )
    )
    assert_rows_equal(lines.select("_weeks.labels"), [("1;03;4;5",)])
    assert_rows_equal(
        pricing.unpivot_hours(lines, "_weeks").select("week", "hours"),
        [("03", 1.5), ("5", 2.0)],
    )
