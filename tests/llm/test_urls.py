"""Test URL rules on hand-written cases and the Markov models against a reference. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from sheetmill.llm import queries, urls
from sheetmill.llm.recipe import URL_RULES
from sheetmill.llm.urls import Rule
from tests.support.compare import assert_rows_equal

URL_PARSE_CASES = {
    "https://WWW.Example.ORG/es/1?q=/x": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/10#top": (
        "example.org",
        "/en/10",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
    "http://example.org?next=http://a.com/fr/": ("example.org", "", None, None),
    "http://É.telecom/fr/": ("É.telecom", "/fr/", None, None),
    "http://a.com:80/fr/": ("a.com:80", "/fr/", None, None),
    "example.org/es/": ("", "", None, None),
    None: ("", "", None, None),
}


def reference_log_likelihood(
    examples: list[bytes], address: bytes, order: int
) -> float:
    def iter_transitions(text: bytes):
        padded = b"\xff" + text + b"\xff"
        for pos in range(1, len(padded)):
            yield [
                padded[pos - length : pos] for length in range(min(order, pos + 1))
            ], padded[pos]

    transition_counts = defaultdict(Counter)
    log_likelihood = 0.0
    for contexts, symbol in (
        transition for example in examples for transition in iter_transitions(example)
    ):
        for context in contexts:
            transition_counts[context][symbol] += 1
    for contexts, symbol in iter_transitions(address):
        probability = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            denominator = counts.total() + urls.ESCAPE_WEIGHT * len(counts)
            probability = (
                counts[symbol] + (denominator - counts.total()) * probability
            ) / denominator
        log_likelihood += math.log(probability)
    return log_likelihood / (len(address) + 1)


def make_labeled_urls(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs where the URL's keywords determine the verdict, with 10% label noise."""
    rng, rows = random.Random(seed), []
    keywords = {
        "allow": "library science garden history".split(),
        "block": "casino pills jackpot xxx".split(),
    }
    for _ in range(count):
        true_label, flipped_label = rng.sample(sorted(keywords), 2)
        url = f"https://{'-'.join(rng.sample(keywords[true_label], 2))}.test/{rng.randrange(10**4)}"
        rows.append((url, true_label if rng.random() < 0.9 else flipped_label))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return urls.fit_url_model(
        spark.createDataFrame(make_labeled_urls(4000, 1), "url string, verdict string")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    result = urls.apply_rules(
        spark.createDataFrame([(url,) for url in URL_PARSE_CASES], "url string"),
        URL_RULES,
    )
    assert_rows_equal(result, [(url, *parts) for url, parts in URL_PARSE_CASES.items()])


@pytest.mark.parametrize(
    ("order", "max_grams"), [(7, 1000), (3, 1000), (3, 25), (7, 0)]
)
def test_log_likelihoods_match_reference(spark, order, max_grams):
    examples = ["ab.c/"] * 4 + ["qrstu/é", "qrstu/é", "", "b"]
    test_urls = [b"ab.c/", b"", "qré?".encode(), b"abab.c/b"]
    train_df = spark.createDataFrame(
        [(address, True) for address in examples], "address string, rejected boolean"
    )
    models = urls._fit_markov_models(train_df, order, max_grams)
    test_df = spark.createDataFrame(
        [(address.decode(),) for address in test_urls], "address string"
    )
    scores = {
        address.encode(): score
        for address, score in urls._with_score(
            test_df, models, test_df.address
        ).collect()
    }
    # The model for accepted URLs has no training data, so it assigns each byte a probability of 1/256.
    expected = {
        url: reference_log_likelihood([*map(str.encode, examples)], url, order)
        + math.log(256)
        for url in test_urls
    }
    assert len(models.frequent.keys) <= max_grams and scores == pytest.approx(expected)


def test_broadcast_size_does_not_affect_results(spark, model, large_input):
    train_df = spark.createDataFrame(
        make_labeled_urls(4000, 1), "url string, verdict string"
    )
    edge_cases = [
        None,
        "",
        "http://é.test/😀",
        *["http://casino.test/"] * 3,
        "http://" + "garden-" * 9000,
    ]
    rows = [
        (url, 0, "kept")
        for url in [*edge_cases, *(url for url, _ in make_labeled_urls(2000, 4))]
    ]
    pages = spark.createDataFrame(rows, "url string, score int, key string")
    broadcast_df, joined_df = (
        urls.filter_urls(pages, [], m)
        for m in (model, urls.fit_url_model(train_df, max_grams=300))
    )
    assert joined_df.columns == broadcast_df.columns and Counter(
        joined_df.collect()
    ) == Counter(broadcast_df.collect())


def test_predictions_on_unseen_urls_are_accurate_and_calibrated(spark, model):
    result = urls.filter_urls(
        spark.createDataFrame(make_labeled_urls(2000, 2), "url string, truth string"),
        [],
        model,
    ).toPandas()
    assert (result.verdict == result.truth).mean() > 0.87
    for _, group in result.groupby("verdict"):
        assert group.block_probability.mean() == pytest.approx(
            (group.truth == "block").mean(), abs=0.05
        )


def test_long_url_is_scored_in_full_and_normalized_by_length(spark, model):
    paths = ["pills" * 1000, "garden-" * 1000, "pills" * 70_000 + "garden-" * 50_000]
    pages = spark.createDataFrame([(f"http://{path}",) for path in paths], "url string")
    spam, benign, mixed = (
        row.score
        for row in urls.filter_urls(pages, [], model).select("score").collect()
    )
    assert abs(spam - benign) > 0.05 and mixed == pytest.approx(
        (spam + benign) / 2, abs=0.005
    )


def test_handles_edge_case_rows_and_rules_override_model(spark, model):
    spam_url = "http://casino-pills.test/"
    rows = [
        (1, spam_url + "ok"),
        (None, spam_url),
        (None, spam_url),
        (3, None),
        (4, ""),
    ]
    pages = spark.createDataFrame(
        [(*row, 1, None) for row in rows],
        "page_id int, url string, host int, score int",
    )
    result = urls.filter_urls(pages, [Rule("allow", "test", "/ok")], model)
    expected = [(1, "allow"), (None, "block"), (None, "block")]
    assert_rows_equal(result.where("host <> ''").select("page_id", "verdict"), expected)
    assert (
        result.where("host = '' AND verdict IS NOT NULL")
        .groupBy("score", "verdict")
        .count()
        .first()["count"]
        == 2
    )
    assert urls.filter_urls(pages.limit(0), URL_RULES, model).isEmpty()


@pytest.mark.parametrize("verdict", [None, "block"])
def test_allows_all_urls_when_training_data_is_missing_a_class(spark, verdict):
    pages = spark.createDataFrame(
        [(url, verdict) for url, _ in make_labeled_urls(20, 3)],
        "url string, verdict string",
    )
    result = urls.filter_urls(pages, [], urls.fit_url_model(pages))
    assert_rows_equal(
        result.select("verdict", "block_probability").distinct(), [("allow", 0.0)]
    )


def test_query_classifies_every_sample_page(spark, medium_folder):
    pages = pq.read_table(f"{medium_folder}/pages.parquet").to_pylist()
    result = queries.url_verdicts(spark, medium_folder).where(
        "verdict IN ('allow', 'block')"
    )
    expected = [(page["page_id"], *urlsplit(page["url"])[1:3]) for page in pages]
    assert_rows_equal(result.select("page_id", "host", "path"), expected)
