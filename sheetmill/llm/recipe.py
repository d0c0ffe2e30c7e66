"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sheetmill.llm import mixing
from sheetmill.llm.token_ids import Encoder
from sheetmill.llm.urls import Rule

MIN_GRADE = 1

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map quality and toxicity labels to a grade: 0 (low quality), 1 (well-formed, toxic) or 2 (other well-formed)."""
    return labels.selectExpr("doc_id", "quality * IF(toxic = 1, 1, 2) AS grade")


def build_mixture_plan(sizes: DataFrame) -> DataFrame:
    """Plan a mixture the same size as the corpus, assigning weights to sources round-robin."""
    return mixing.plan_mixture(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )


def load_encoder(folder: str | None = None) -> Encoder:
    """Load the tokenizer used for training runs, which supports word-by-word encoding."""
    return Encoder(TOKENIZER_FILE, folder, by_word=True)
