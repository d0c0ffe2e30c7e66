"""Entity resolution for client names, role spellings and workbooks, following transitive links to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, md5, unhex

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.cells import label, null_if_missing
from sheetmill.operators.graphs import connected_components, find_roots
from sheetmill.operators.joins import join_on
from sheetmill.operators.similarity import build_single_edit_edges
from sheetmill.scratch import materialize


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's `node`."""
    joined = join_on(nodes, connected_components(edges), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def group_client_names(plan_workbooks: DataFrame) -> DataFrame:
    """Assign a common `client_key` to client names that are connected through shared projects.

    Each name is linked only to its project's smallest name, which connects them without generating all pairs.
    """
    project_clients = (
        plan_workbooks.select(
            "project_id", label(null_if_missing("client_cell")).alias("node")
        )
        .dropna()
        .distinct()
    )
    anchors = project_clients.groupBy("project_id").agg(F.min("node").alias("anchor"))
    edges = materialize(
        join_on(project_clients, anchors, "project_id")
        .groupBy("node", "anchor")
        .count(),
        "client-links",
    )
    # Each project has exactly one anchor, so counting only at the anchor avoids double counting within a client.
    names = edges.groupBy("node").agg(
        *sums_or_zero(projects="IF(node = anchor, count, 0)")
    )
    clustered = _with_component(names, edges.selectExpr("node AS src", "anchor AS dst"))
    clients = clustered.groupBy("component").agg(
        expr("count(*) AS names"), *sums_or_zero("projects")
    )
    return join_on(clustered.drop("projects"), clients, "component").selectExpr(
        "node AS name", "component AS client_key", "names", "projects"
    )


def group_role_spellings(plan_lines: DataFrame, rate_lines: DataFrame) -> DataFrame:
    """Cluster role spellings connected by single edits and map each to the most frequent one in its cluster."""
    raw_counts = (
        plan_lines.select("role")
        .union(rate_lines.select("role"))
        .groupBy("role")
        .count()
    )
    spelling_counts = (
        raw_counts.groupBy(label(null_if_missing("role")).alias("text"))
        .agg(*sums_or_zero(uses="count"))
        .dropna()
    )
    spellings = materialize(
        spelling_counts.withColumn("node", unhex(md5("text"))), "spellings"
    )
    clustered = _with_component(spellings, build_single_edit_edges(spellings))
    groups = clustered.groupBy("component").agg(
        expr("min_by(text, struct(-uses, text)) AS preferred"),
        expr("count(*) AS group_size"),
    )
    return join_on(clustered, groups, "component").selectExpr(
        "text AS spelling", "uses", "preferred", "group_size"
    )


def trace_workbook_lineage(plan_workbooks: DataFrame) -> DataFrame:
    """Trace each workbook's copy lineage to its root and count the workbooks that share that root.

    `source_lost` is true if the root was itself copied from a workbook missing from the register. All
    derived columns are null for a workbook whose lineage contains a cycle.
    """
    lineage = find_roots(
        plan_workbooks.selectExpr("workbook_id AS node", "copied_from AS parent")
    )
    family_sizes = (
        lineage.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(expr("count(*) AS family_size"))
    )
    return join_on(lineage, family_sizes, "root", "left").selectExpr(
        "node AS workbook_id",
        "root AS root_id",
        "int(depth) AS depth",
        "IF(root IS NULL, NULL, root_parent IS NOT NULL) AS source_lost",
        "family_size",
    )
