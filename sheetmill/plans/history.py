"""Revision history, entity resolution and lineage for projects, clients, roles and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmill.jobs.plan_tables import RateHistory
from sheetmill.operators import identity, revisions
from sheetmill.plans import inputs, sql
from sheetmill.scratch import new_scratch_path
from sheetmill.sources.tables import read_table, read_tables


def revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned hours added, removed or changed between consecutive revisions of each project."""
    return revisions.diff_revision_hours(
        read_table(spark, folder, "plan_books"), inputs.lines(spark, folder)
    )


REVISION_DIFF_SQL = f"""
WITH {sql.PLAN_ENTRIES_CTE}, {sql.WORKBOOKS_CTE}, steps AS (
    SELECT project_id, workbook_id, lag(workbook_id) OVER (PARTITION BY project_id ORDER BY revision) AS previous_id
    FROM books QUALIFY revision > 1
), planned AS (
    SELECT workbook_id AS planned_in, {sql.KEYS}, week, sum(hours) AS hours FROM entries GROUP BY ALL
), sides AS (
    SELECT s.*, {sql.KEYS}, week, max(hours) FILTER (planned_in = previous_id) AS old_hours,
           max(hours) FILTER (planned_in = workbook_id) AS new_hours
    FROM steps s JOIN (SELECT workbook_id, unnest([workbook_id, previous_id]) AS planned_in FROM steps)
         USING (workbook_id)
    JOIN planned USING (planned_in) GROUP BY ALL
)
SELECT * EXCLUDE (old_hours, new_hours),
       CASE WHEN old_hours IS NULL THEN 'added' WHEN new_hours IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_hours, new_hours
FROM sides WHERE coalesce(abs(new_hours - old_hours) > 0.001, true)
"""


def rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 table of each project's rates across revisions and return its validity periods."""
    history = RateHistory(spark, new_scratch_path(spark, "rate-history"))
    history.rebuild(read_table(spark, folder, "plan_books"), inputs.card(spark, folder))
    return history.periods()


RATE_HISTORY_SQL = f"""
WITH {sql.RATE_CARD_CTE}, {sql.WORKBOOKS_CTE}, rates AS (
    SELECT project_id, revision, {sql.KEYS}, level, arg_min(rate, rate_row) AS rate
    FROM card JOIN books USING (workbook_id) WHERE rate IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT project_id, {sql.KEYS}, level, min(revision)::INT AS first_revision, max(revision)::INT AS last_revision,
           rate
    FROM (SELECT *, revision - row_number() OVER (PARTITION BY project_id, {sql.KEYS}, level,
    rate ORDER BY revision) AS run
          FROM rates)
    GROUP BY project_id, {sql.KEYS}, level, rate, run
)
SELECT r.*, opening.saved_at AS valid_from, closing.saved_at AS valid_to, closing.workbook_id IS NULL AS is_current
FROM runs r
JOIN books opening ON opening.project_id = r.project_id AND opening.revision = r.first_revision
LEFT JOIN books closing ON closing.project_id = r.project_id AND closing.revision = r.last_revision + 1
"""


def client_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Group the names that refer to the same client, linking renames through shared projects."""
    return identity.group_client_names(read_table(spark, folder, "plan_books"))


CLIENT_IDENTITY_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT project_id, {sql.label(sql.null_if_missing("client_cell"))} AS name FROM plan_books WHERE name IS NOT NULL
), links AS (
    SELECT DISTINCT a.name AS src, b.name AS dst FROM uses a JOIN uses b USING (project_id)
), reach AS (
    SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
), keyed AS (
    SELECT src AS name, min(dst) AS client_key, count(*) AS names FROM reach GROUP BY src
)
SELECT * FROM keyed
JOIN (SELECT client_key, count(DISTINCT project_id) AS projects FROM keyed JOIN uses USING (name) GROUP BY ALL)
     USING (client_key)
"""


def role_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group role spelling variants across all plans and rate cards, and propose a canonical spelling for review."""
    return identity.group_role_spellings(
        *read_tables(spark, folder, "plan_lines", "rate_lines")
    )


ROLE_SPELLING_GROUPS_SQL = f"""
WITH RECURSIVE spellings AS (
    SELECT {sql.label(sql.null_if_missing("role"))} AS spelling, count(*) AS uses
    FROM (SELECT role FROM plan_lines UNION ALL SELECT role FROM rate_lines) WHERE spelling IS NOT NULL GROUP BY ALL
), shortened AS (
    SELECT spelling, place, left(spelling, place) || substr(spelling, place + 2) AS rest
    FROM (SELECT spelling, unnest(range(length(spelling))) AS place FROM spellings)
), edits AS (
    SELECT a.spelling AS src, b.spelling AS dst FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT a.spelling, b.spelling FROM shortened a JOIN spellings b ON b.spelling = a.rest
), links AS (
    SELECT src, dst FROM edits UNION SELECT dst, src FROM edits
), reach AS (
    SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
)
SELECT own.spelling, own.uses, first(other.spelling ORDER BY other.uses DESC, other.spelling) AS preferred,
       count(*) AS group_size
FROM reach JOIN spellings own ON own.spelling = src JOIN spellings other ON other.spelling = dst GROUP BY ALL
"""


def workbook_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each workbook's copy lineage to the root workbook that supplied its template and rates."""
    return identity.trace_workbook_lineage(read_table(spark, folder, "plan_books"))


WORKBOOK_LINEAGE_SQL = """
WITH RECURSIVE traced AS (
    SELECT workbook_id, workbook_id AS root_id, 0 AS depth, copied_from IS NOT NULL AS source_lost
    FROM plan_books WHERE copied_from IS NULL OR copied_from NOT IN (SELECT workbook_id FROM plan_books)
    UNION ALL
    SELECT b.workbook_id, t.root_id, t.depth + 1, t.source_lost
    FROM traced t JOIN plan_books b ON b.copied_from = t.workbook_id
)
SELECT workbook_id, root_id, depth, source_lost, family_size
FROM plan_books LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM traced)
     USING (workbook_id)
"""
