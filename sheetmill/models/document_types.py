"""Document type classification from text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sheetmill.functions.cells import label
from sheetmill.functions.text import TOKEN_PATTERN, tokens
from sheetmill.models.classifier import cross_predict
from sheetmill.models.evaluation import EvaluationResult, assign_fold
from sheetmill.operators.partitioning import spread


def predict_document_types(
    documents: DataFrame, num_folds: int = 4
) -> EvaluationResult:
    """Return the `known_type` and the text-based `predicted_type` of each document whose `text` has a token.

    A prediction imputes a missing `doc_type`, and one that disagrees with the given type suggests a labelling error.
    Folds are assigned by text to prevent leakage from a document or its exact duplicates.
    """
    examples = (
        spread(documents, "doc_id")
        .filter(col("text").rlike(TOKEN_PATTERN))
        .select(
            "doc_id",
            label("doc_type").alias("label"),
            assign_fold("text", num_folds),
            tokens("text").alias("tokens"),
        )
    )
    predictions = cross_predict(examples, ["doc_id"], num_folds).selectExpr(
        "doc_id", "label AS known_type", "predicted AS predicted_type"
    )
    summary = predictions.filter("known_type IS NOT NULL").agg(
        expr("count(*) AS documents"),
        expr("avg(int(known_type <=> predicted_type)) AS accuracy"),
    )
    return EvaluationResult.report("Document types", predictions, summary)
