"""Batch execution of logged search requests, each scoped to one patient's documents.

A *query* is identified by a patient and a set of terms. Requests with the same query share one result set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    split,
    struct,
    transform,
)

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.text import snippet, tokens
from sheetmill.operators.access import deduplicate_requests
from sheetmill.operators.documents import postings, with_text
from sheetmill.operators.joins import fan_out_join, join_on, prune_if_large
from sheetmill.operators.ordering import top_n
from sheetmill.operators.partitioning import is_small, spread
from sheetmill.scratch import materialize

HITS_PER_SEARCH = 10

_QUERY_KEY = ("patient_id", "query")
_POSTING_LIST_KEY = ("patient_id", "term")

# An inverted index lookup that maps (patient, term) pairs to their postings, such as `TextIndex.lists`.
Lookup = Callable[[DataFrame], DataFrame]


def make_postings_lookup(postings: DataFrame) -> Lookup:
    """Create a `Lookup` backed by a DataFrame of postings."""
    return lambda lookup_keys: join_on(
        postings, lookup_keys.distinct(), _POSTING_LIST_KEY, "semi"
    )


def searches(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated search requests that have a patient and at least one token, keeping `extra_cols`.

    `query` is the sorted distinct tokens joined by spaces. `first_token` is the first token of the original text.
    """
    tokenized = deduplicate_requests(
        requests, "search", "patient_id", "q", *extra_cols
    ).withColumn("tokens", tokens("q"))
    parsed = tokenized.selectExpr(
        "request_id",
        "patient_id",
        *extra_cols,
        "array_join(sort_array(array_distinct(tokens)), ' ') AS query",
        "get(tokens, 0) AS first_token",
    )
    return parsed.filter("patient_id IS NOT NULL AND first_token IS NOT NULL")


def _explode_query_terms(queries: DataFrame) -> DataFrame:
    """Explode each query into one row per `term`, with the query's term count in `terms`."""
    tokenized = queries.withColumn("words", split("query", " "))
    return tokenized.selectExpr(
        "*", "size(words) AS terms", "explode(words) AS term"
    ).drop("words")


def _find_candidates(query_terms: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Join each query to the postings of its rarest `term`, dropping queries in which any term has no postings."""
    rarest_terms = (
        join_on(
            query_terms,
            posting_lists.groupBy(*_POSTING_LIST_KEY).count(),
            _POSTING_LIST_KEY,
        )
        .groupBy(*_QUERY_KEY)
        .agg(
            expr("min(struct(count, term)) AS rarest"),
            expr("count(*) = max(terms) AS answerable"),
        )
    )
    anchor_terms = rarest_terms.filter("answerable").select(*_QUERY_KEY, "rarest.*")
    anchor_terms = (
        anchor_terms if is_small(anchor_terms) else materialize(anchor_terms, "anchors")
    )
    counts = anchor_terms.groupBy(*_POSTING_LIST_KEY).agg(
        expr("count(*) AS left_rows"), expr("max(count) AS right_rows")
    )
    return fan_out_join(
        anchor_terms.drop("count"), posting_lists, _POSTING_LIST_KEY, "inner", counts
    )


def find_matching_documents(
    queries: DataFrame, index: Lookup, best: int | None = None
) -> DataFrame:
    """For each distinct query, return the documents containing all its terms, with summed term frequency as `score`.

    Only documents containing a query's rarest term are candidates. Joining on every term would pair each query
    that uses a common word with most of its patient's documents, and one patient may have a third of all documents.
    If `best` is set, single-term queries return only their top `best` documents.
    """
    query_terms = _explode_query_terms(queries.distinct())
    posting_lists = materialize(
        index(_explode_query_terms(queries).select(*_POSTING_LIST_KEY)).select(
            *_POSTING_LIST_KEY, "doc_id", "tf"
        ),
        "posting-lists",
    )
    single_term_postings = join_on(
        posting_lists, query_terms.filter("terms = 1"), _POSTING_LIST_KEY, "semi"
    )
    single_term_matches = (
        top_n(single_term_postings, _POSTING_LIST_KEY, [desc("tf"), "doc_id"], best)
        if best
        else single_term_postings
    )
    remaining_terms = _find_candidates(
        query_terms.filter("terms > 1"), posting_lists
    ).selectExpr(
        *_QUERY_KEY,
        "doc_id",
        "tf AS anchor_tf",
        "explode(array_remove(split(query, ' '), term)) AS term",
    )
    scored = (
        join_on(remaining_terms, posting_lists, [*_POSTING_LIST_KEY, "doc_id"])
        .groupBy(*_QUERY_KEY, "doc_id")
        .agg(
            expr("max(anchor_tf) + sum(tf) AS score"),
            expr("count(*) + 1 = size(split(query, ' ')) AS complete"),
        )
    )
    return (
        scored.filter("complete")
        .drop("complete")
        .union(single_term_matches.select(*_POSTING_LIST_KEY, "doc_id", "tf"))
    )


def rank_hits(
    search_requests: DataFrame, index: Lookup, max_hits: int = HITS_PER_SEARCH
) -> DataFrame:
    """Return the top `max_hits` documents for each row of `searches`, by score and then ID, with their `position`."""
    matches = find_matching_documents(
        search_requests.select(*_QUERY_KEY), index, max_hits
    )
    return join_on(
        search_requests,
        top_n(matches, _QUERY_KEY, [desc("score"), "doc_id"], max_hits),
        _QUERY_KEY,
    )


def rank_point_in_time_hits(
    search_requests: DataFrame,
    versions: DataFrame,
    files: DataFrame,
    max_hits: int = HITS_PER_SEARCH,
) -> DataFrame:
    """Rank hits like `rank_hits`, using the versions from `build_version_intervals` that were valid at request time.

    `search_requests` must have `requested_at`. Each hit also has its version's `created_at` and length in `tokens`.
    """
    texts = with_text(
        spread(
            versions.selectExpr("upload_id AS doc_id", "patient_id", "file_id"),
            "doc_id",
        ),
        files,
    )
    index = materialize(postings(texts.drop("file_id")), "version-index")
    doc_lengths = index.groupBy(col("doc_id").alias("upload_id")).agg(
        F.sum("tf").alias("tokens")
    )
    matches = find_matching_documents(
        search_requests.select(*_QUERY_KEY), make_postings_lookup(index)
    )
    intervals = versions.drop("patient_id", "file_id").join(doc_lengths, "upload_id")
    versioned_matches = join_on(
        matches.withColumnRenamed("doc_id", "upload_id"), intervals, "upload_id"
    )
    candidates = fan_out_join(
        search_requests, materialize(versioned_matches, "matches"), _QUERY_KEY, "inner"
    )
    valid_hits = candidates.filter(
        "created_at <= requested_at AND nvl(requested_at < replaced_at, true)"
    )
    return top_n(valid_hits, ["request_id"], [desc("score"), "doc_id"], max_hits).drop(
        "replaced_at"
    )


def add_snippets(hits: DataFrame, documents: DataFrame, files: DataFrame) -> DataFrame:
    """Add to each hit a `snippet` of its document around the search's first token.

    Each text is fetched and lowercased once, regardless of how many searches match it. The tokens collected
    for a document all occur in its text, so their total size is bounded by the text's size.
    """
    tokens_by_doc = hits.groupBy("doc_id").agg(
        collect_set("first_token").alias("wanted")
    )
    doc_files = prune_if_large(
        documents.select("doc_id", "file_id"), hits.select("doc_id")
    )
    files = prune_if_large(
        files, join_on(doc_files, hits, "doc_id", "semi").select("file_id")
    )
    texts = with_text(join_on(tokens_by_doc, doc_files, "doc_id"), files)
    snippet_structs = transform(
        "wanted",
        lambda token: struct(
            token.alias("first_token"),
            snippet(col("text"), col("lowered"), token).alias("snippet"),
        ),
    )
    snippets = texts.withColumn("lowered", lower("text")).select(
        "doc_id", inline(snippet_structs)
    )
    return join_on(hits, snippets, ["doc_id", "first_token"], "left")


def run_searches(
    requests: DataFrame, index: Lookup, documents: DataFrame, files: DataFrame
) -> DataFrame:
    """Return ranked hits with snippets for every search in `requests`. `documents` maps `doc_id` to `file_id`."""
    hits = materialize(
        rank_hits(materialize(searches(requests), "searches"), index), "hits"
    )
    return add_snippets(hits, documents, files).select(
        "request_id", "position", "patient_id", "doc_id", "score", "snippet"
    )


def find_zero_result_queries(
    requests: DataFrame, index: Lookup, terms: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return queries with no results for at least one known patient, flagging those with a term not in `terms`."""
    known_patient_searches = join_on(searches(requests), patients, "patient_id", "semi")
    queries = materialize(
        known_patient_searches.groupBy(*_QUERY_KEY).agg(expr("count(*) AS searches")),
        "questions",
    )
    matched_queries = (
        find_matching_documents(queries.select(*_QUERY_KEY), index, best=1)
        .select(*_QUERY_KEY)
        .distinct()
    )
    query_stats = (
        join_on(
            queries, matched_queries.withColumn("hit", lit(True)), _QUERY_KEY, "left"
        )
        .groupBy("query")
        .agg(
            *sums_or_zero("searches", misses="IF(hit, 0, searches)"),
            expr("count_if(hit IS NULL) AS patients"),
        )
    )
    vocabulary = terms.select("term").distinct()
    unknown_terms = join_on(
        _explode_query_terms(queries.select("query").distinct()),
        vocabulary,
        "term",
        "anti",
    )
    flags = unknown_terms.selectExpr("query", "true AS unknown_term").distinct()
    return join_on(query_stats.filter("misses > 0"), flags, "query", "left").fillna(
        False, ["unknown_term"]
    )


def find_frequent_terms(requests: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return terms occurring in at least 1 / `one_in_n` of searches, with their `requests` count and total `searches`.

    Terms are partially aggregated before the shuffle, so exact counts cost no more here than a sketch would.
    """
    search_requests = deduplicate_requests(requests, "search", "q")
    # Append a null term to every search to get the total search count in the same pass.
    terms = search_requests.select(
        explode(array_append(array_distinct(tokens(expr("nvl(q, '')"))), None)).alias(
            "term"
        )
    )
    counts = materialize(
        terms.groupBy("term").agg(expr("count(*) AS requests")), "term-counts"
    )
    total_searches = counts.filter("term IS NULL").select("requests").scalar()
    term_counts = counts.filter("term IS NOT NULL").withColumn(
        "searches", total_searches
    )
    return term_counts.filter(col("requests") * one_in_n >= col("searches"))
