"""Learn aliases that map unknown headers to standard columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    format_string,
    least,
    length,
    lit,
    log1p,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from sheetmill.functions.cells import folded, number
from sheetmill.functions.headers import is_week
from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.models.classifier import cross_predict
from sheetmill.models.evaluation import EvaluationResult, assign_fold
from sheetmill.operators import inspection, sheets, validation
from sheetmill.operators.joins import join_on
from sheetmill.scratch import materialize

# The columns of the standard plan template, excluding week columns.
PLAN_COLUMNS = (
    "category",
    "role",
    "market_region",
    "department",
    "team",
    "specialization",
    "name",
    "bill rate",
    "rate card override",
    "disc. % override",
    "bill rate override",
    "final billable rate",
    "total fees",
    "cost rate",
    "cost rate override",
    "final cost rate",
    "total cost",
    "gross margin",
    "total hours",
)

# Thresholds for proposing an alias; see `propose_aliases`.
MIN_AGREEMENT = 0.6
MIN_FAMILIARITY = 0.5

FEATURE_BUCKETS = 2**16

_COLUMN_KEY = ("workbook_id", "sheet", "col_idx")


def _cell_features() -> Column:
    """Extract a cell's features: magnitude and precision for numbers, normalized value and word shape for text."""
    value, amount = col("value"), col("amount")
    decimals = length(regexp_extract(value, r"\.([0-9]*)", 1))
    numeric_features = array(
        format_string("size:%d", floor(log1p(F.abs(amount)) * 3)),
        format_string("decimals:%d", least(decimals, lit(3))),
    )
    shape = regexp_replace(regexp_replace(value, r"\p{L}+", "a"), r"\p{N}+", "9")
    text_features = array(
        concat(lit("text:"), folded(value)), concat_ws(":", "kind", shape)
    )
    return when(amount.isNotNull(), numeric_features).otherwise(text_features)


def _trigrams(name: Column) -> Column:
    padded = concat(lit(" "), regexp_replace(name, r"[\s_]+", " "), lit(" "))
    return regexp_extract_all(
        regexp_replace(padded, "[0-9]", "9"), lit("(?s)(?=(...))"), 1
    )


def _extract_column_features(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the `name`, features (`traits`) and `standard` name of each populated rate or plan sheet column.

    Features are hashed into buckets before aggregation, so their number is bounded regardless of column length.
    """
    cells = inspection.get_data_cells(
        sheets.filter_by_sheet_names(sheet_rows, layout.rate_sheet, layout.plan_sheet),
        layout,
    )
    values = (
        cells.select(*_COLUMN_KEY, "value", "kind")
        .distinct()
        .withColumn("amount", number("value"))
    )
    features = (
        values.select(*_COLUMN_KEY, explode(_cell_features()).alias("trait"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            expr(
                f"transform(collect_set(pmod(hash(trait), {FEATURE_BUCKETS})), bucket -> 'trait ' || bucket) AS traits"
            )
        )
    )
    name = col("name")
    is_plan_sheet = col("sheet") == "plan"
    is_standard = when(is_plan_sheet, name.isin(*PLAN_COLUMNS, *layout.keys)).otherwise(
        name.isin(*layout.rate_columns)
    )
    standard_name = when(is_standard, name).when(is_plan_sheet & is_week(name), "week")
    headers = sheets.get_header_columns(sheet_rows, layout).select(
        *_COLUMN_KEY, "name", standard_name.alias("standard")
    )
    return headers.join(features, list(_COLUMN_KEY), "left")


def _count_votes(predictions: DataFrame, column_features: DataFrame) -> DataFrame:
    """Compute `votes`, `familiarity` and `vacancy` for each unknown header and predicted `standard` name."""
    known_features = column_features.selectExpr(
        "sheet", "standard", "explode(traits) AS trait", "1 AS familiar"
    ).distinct()
    existing_columns = (
        column_features.filter("standard <> 'week'")
        .selectExpr("workbook_id", "sheet", "standard", "0 AS vacant")
        .distinct()
    )
    # Skip sheets with no standard header: their rows have shifted, so the header row contains data.
    valid_predictions = join_on(
        predictions,
        existing_columns.select("workbook_id", "sheet"),
        ["workbook_id", "sheet"],
        "semi",
    )
    features = join_on(
        valid_predictions,
        existing_columns,
        ["workbook_id", "sheet", "standard"],
        "left",
    ).selectExpr(
        "sheet", "name", "standard", "vacant", "posexplode(traits) AS (index, trait)"
    )
    return (
        join_on(features, known_features, ["sheet", "standard", "trait"], "left")
        .groupBy("sheet", "name", "standard")
        .agg(
            expr("count_if(index = 0) AS votes"),
            expr("avg(nvl(familiar, 0)) AS familiarity"),
            expr("avg(IF(index = 0, nvl(vacant, 1), NULL)) AS vacancy"),
        )
    )


def _count_alias_collisions(
    aliases: DataFrame, column_features: DataFrame, valid_workbooks: DataFrame
) -> DataFrame:
    """For each alias, count the valid workbooks in which applying all `aliases` would duplicate its column name."""
    renames = aliases.selectExpr("sheet", "header AS name", "standard_column")
    aliased_columns = join_on(
        join_on(column_features, valid_workbooks, "workbook_id", "semi"),
        renames,
        ["sheet", "name"],
        "left",
    )
    name_count_expr = "count(*) OVER (PARTITION BY workbook_id, sheet, nvl(standard_column, name)) AS twins"
    collisions = aliased_columns.selectExpr(
        "workbook_id", "sheet", "name AS header", name_count_expr
    ).filter("twins > 1")
    return collisions.groupBy("sheet", "header").agg(
        expr("count(DISTINCT workbook_id) AS would_break")
    )


def propose_aliases(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT, num_folds: int = 3
) -> EvaluationResult:
    """Predict the matching `standard_column`, if any, for each non-standard header.

    The model is trained on columns with standard headers, using header trigrams and cell features.
    Across the `columns` with a given unknown header, `agreement` is the fraction assigned the top-voted name,
    `familiarity` is the fraction of their features also seen in standard columns of that name, and `vacancy` is the
    fraction whose sheet has no column of that name. A header is `proposed` as an alias only if all three meet their
    thresholds, which excludes columns that are simply new. Aliases that would cause a name collision in a valid
    workbook (`would_break`) are not proposed, so all proposals can be applied together. A header whose cells resemble
    hours is flagged `week_like` and gets no standard column, since an alias cannot map to a week. Accuracy is measured
    on standard columns with their headers masked.
    """
    column_features = materialize(
        _extract_column_features(sheet_rows, layout), "columns"
    )
    populated = column_features.filter("traits IS NOT NULL").select(
        "*", assign_fold("workbook_id", num_folds)
    )
    with_headers = populated.withColumns(
        {"label": col("standard"), "tokens": concat("traits", _trigrams(col("name")))}
    )
    without_headers = populated.filter("standard <> 'week'").selectExpr(
        "*", "traits AS tokens", "true AS hidden"
    )
    # Prefix labels and tokens with the sheet type, so a rate column is never classified as a plan-only column.
    prefixed_cols = {
        "label": expr("sheet || label"),
        "tokens": expr("transform(tokens, token -> sheet || token)"),
    }
    examples = with_headers.unionByName(
        without_headers, allowMissingColumns=True
    ).withColumns(prefixed_cols)
    predictions = cross_predict(
        examples,
        [*_COLUMN_KEY, "hidden"],
        num_folds,
        smoothing=0.01,
        min_evidence=0,
        wanted="label IS NULL",
    ).withColumn("predicted", expr("substr(predicted, length(sheet) + 1)"))
    alias_predictions = predictions.filter("standard IS NULL").withColumn(
        "standard", col("predicted")
    )
    best_matches = (
        _count_votes(alias_predictions, column_features)
        .groupBy("sheet", "name")
        .agg(
            expr("sum(votes) AS columns"),
            expr("max(struct(votes, familiarity, standard, vacancy)) AS best"),
        )
    )
    proposals = best_matches.selectExpr(
        "sheet",
        "name AS header",
        "IF(best.familiarity > 0, nullif(best.standard, 'week'), NULL) AS standard_column",
        "best.familiarity > 0 AND best.standard = 'week' AS week_like",
        "columns",
        "best.votes / columns AS agreement",
        "best.familiarity",
        "best.vacancy",
    )
    # Columns without a header have a placeholder name that only encodes their position.
    is_aliasable = col("standard_column").isNotNull() & ~col("header").startswith(
        "unnamed: "
    )
    is_confident = is_aliasable & expr(
        f"least(agreement, vacancy) >= {MIN_AGREEMENT} AND familiarity >= {MIN_FAMILIARITY}"
    )
    proposals = materialize(proposals, "proposals")
    valid_workbooks = (
        validation.verdicts(sheet_rows, layout)
        .filter("rule IS NULL")
        .select("workbook_id")
    )
    with_collisions = proposals.join(
        _count_alias_collisions(
            proposals.filter(is_confident), column_features, valid_workbooks
        ),
        ["sheet", "header"],
        "left",
    )
    final_proposals = with_collisions.fillna(0, ["would_break"]).withColumn(
        "proposed", is_confident & (col("would_break") == 0)
    )
    summary = predictions.filter("hidden").agg(
        expr("count(*) AS columns"),
        expr("avg(int(standard <=> predicted)) AS accuracy_without_header"),
    )
    return EvaluationResult.report("Header aliases", final_proposals, summary)


def apply_proposed_aliases(layout: Layout, proposals: Iterable[Row]) -> Layout:
    """Return a copy of `layout` with the `proposed` rows from `propose_aliases` added as aliases."""
    aliases = {"rate": dict(layout.rate_aliases), "plan": dict(layout.plan_aliases)}
    for row in proposals:
        if row.proposed:
            aliases[row.sheet][row.header] = row.standard_column
    return replace(layout, rate_aliases=aliases["rate"], plan_aliases=aliases["plan"])
