"""Test each pipeline stage against its own input, using sample documents plus synthetic and edge-case rows."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from sheetmill.llm.tables import DOCUMENT_COLUMNS, read_corpus_table

ORIGINAL, EXACT_COPY, NEAR_COPY, HALF_COPY, LEAK, JUNK, NO_TEXT = range(10_000, 10_007)

# Fake credential for testing.
SECRET = "password=hunter2hunter2"

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(spark, medium_folder, tmp_path_factory):
    """Run the pipeline and return each stage's input rows keyed by stage name, plus the output and labels."""
    folder = tmp_path_factory.mktemp("corpus")
    stage_inputs = {}
    docs, labels = (
        pq.read_table(f"{medium_folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_docs = (
        docs.to_pandas()
        .merge(labels.to_pandas())
        .query("quality == 1 and toxic == 0 and lang == 'en'")
    )
    words = random.Random(1).choices(
        [word for word in " ".join(clean_docs.text).split() if word.isalpha()], k=900
    )
    word_lists = [
        words[:300],
        words[:300],
        [*words[:150], "the", *words[150:300]],
        words[150:450],
        [*words[600:], SECRET],
    ]
    synthetic_texts = [*map(" ".join, word_lists), "BUY!! NOW!! " * 99, None]
    rows = [
        (doc_id, text, "en", "src1", text and len(text))
        for doc_id, text in enumerate(synthetic_texts, start=ORIGINAL)
    ]
    synthetic_docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_COLUMNS, row)) for row in rows], docs.schema
    )
    pq.write_table(
        pa.concat_tables([docs, synthetic_docs]), folder / "documents.parquet"
    )
    pq.write_table(labels, folder / "labels.parquet")

    def spy_on_stage(name, stage):
        def run(session, input_df, sf_dir):
            assert tuple(input_df.columns) == DOCUMENT_COLUMNS and input_df.inputFiles()
            stage_inputs[name] = input_df.collect()
            return stage(session, input_df, sf_dir)

        return name, run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [spy_on_stage(*stage) for stage in STAGES.items()],
        )
        sequences = corpus_pipeline.run(spark, str(folder)).collect()
    return {**stage_inputs, "sequences": sequences, "labels": labels.to_pylist()}


def ids(rows) -> set:
    return {row.doc_id for row in rows}


def test_quality_filter_drops_only_low_quality_documents(results):
    retained_ids = ids(results["near_duplicates"])
    assert retained_ids >= {
        ORIGINAL,
        EXACT_COPY,
        NEAR_COPY,
        HALF_COPY,
        LEAK,
    } and not retained_ids & {JUNK, NO_TEXT}
    assert (
        sum(
            (label["doc_id"] in retained_ids) != label["quality"]
            for label in results["labels"]
        )
        <= 2
    )


def test_deduplication_keeps_one_document_per_cluster(results):
    deduplicated = results["secrets"]
    assert ids(deduplicated) & {ORIGINAL, EXACT_COPY, NEAR_COPY, HALF_COPY} == {
        ORIGINAL,
        HALF_COPY,
    }
    assert len({row.text for row in deduplicated}) == len(deduplicated) and set(
        deduplicated
    ) <= set(results["near_duplicates"])


def test_redaction_changes_only_secrets(results):
    before = {row.doc_id: row for row in results["secrets"]}
    after = {row.doc_id: row for row in results["mixing"]}
    assert before.keys() == after.keys() and after[LEAK].text == before[
        LEAK
    ].text.replace(SECRET, "[REDACTED]")
    assert all(
        row == before[doc_id] or "[REDACTED]" in row.text
        for doc_id, row in after.items()
    )
    assert all(row.n_chars == len(row.text) for row in after.values())


def test_mixing_resamples_documents_and_preserves_word_count(results):
    before, after = (
        sum(len(row.text.split()) for row in results[name])
        for name in ("mixing", "packing")
    )
    assert after == pytest.approx(before, rel=0.03) and set(results["packing"]) < set(
        results["mixing"]
    )
    assert 1 < max(Counter(results["packing"]).values()) <= 3


def test_packing_includes_every_document_copy(results):
    packed_copies = Counter()
    for row in results["sequences"]:
        packed_copies[row.doc_id] += row.length / row.doc_tokens
    assert packed_copies == pytest.approx(
        Counter(row.doc_id for row in results["packing"])
    )
    assert len({row.sequence_id for row in results["sequences"]}) == len(
        results["sequences"]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, medium_folder, side_by_side, request, name
):
    rows = [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, "twice"),
        (-3, "twice"),
        (-4, "very long " * 100_000),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, surplus int, copies int, size int"
    docs = spark.createDataFrame(
        [(*row, None, None, None, 1, 2, 3) for row in rows], schema
    )

    def check(stage: str) -> None:
        result = STAGES[stage](spark, docs, medium_folder)
        assert stage == "packing" or tuple(result.columns) == DOCUMENT_COLUMNS
        actual = (result.where("start = 0") if stage == "packing" else result).collect()
        expected = set(rows) if stage == "near_duplicates" else rows
        assert Counter(row.doc_id for row in actual) == Counter(
            doc_id for doc_id, _ in expected
        )
        assert STAGES[stage](spark, docs.limit(0), medium_folder).isEmpty()

    side_by_side(request, check)


def test_fitted_quality_model_scores_edge_case_rows(spark, medium_folder):
    docs = read_corpus_table(spark, medium_folder, "documents")
    clean_docs = docs.join(
        read_corpus_table(spark, medium_folder, "labels").where(
            "quality = 1 AND toxic = 0"
        ),
        "doc_id",
    )
    text = clean_docs.orderBy("n_chars", ascending=False).first().text
    rows = [
        (-1, None),
        (-2, ""),
        (None, text),
        (-3, text),
        (-3, text),
        (-4, text * 50),
        (-5, "BUY!! NOW!! " * 100_000),
    ]
    edge_case_docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "tail_probability", lit(0)
    )
    filtered_docs = STAGES["quality"](
        spark, docs.unionByName(edge_case_docs, allowMissingColumns=True), medium_folder
    )
    assert Counter(
        row.doc_id for row in filtered_docs.where("nvl(doc_id, -9) < 0").collect()
    ) == {None: 1, -3: 2, -4: 1}
