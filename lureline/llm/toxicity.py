"""Train a toxicity classifier on labelled texts and score whole documents (see ``toxicity_model``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8, xxhash64

from lureline.llm.columns import stored_size_bytes
from lureline.llm.staging import StagingArea
from lureline.llm.texts import split_text_batches
from lureline.llm.toxicity_model import ToxicityScorer, ToxicityModel, train


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4000,
    sample_bytes: int = 10 << 20,
) -> ToxicityModel:
    """Train on texts (single sentences or longer) whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    The model is fitted on the driver, using a hash-based sample of whole texts with at most ``sample_rows``
    rows and ``sample_bytes`` bytes of text per class. The text is the only feature.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Duplicate ids use
    the lexicographically smallest text. If either class is missing, e.g. for empty input, the model
    classifies everything as clean.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_key = xxhash64("doc_id")
    clean, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(sample_key)
        .limit(sample_rows)
        for label in (0, 1)
    )
    with StagingArea(docs.sparkSession) as staging:
        labelled = docs.select("doc_id", "text").join(
            broadcast(clean.union(toxic)), "doc_id"
        )
        candidates = staging.store(
            labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        sizes = candidates.select(
            "doc_id", "toxic", stored_size_bytes().alias("size")
        ).filter(col("size") <= sample_bytes)
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy(sample_key)
        )
        within_budget = (
            sizes.coalesce(1)
            .withColumn("so_far", cumulative_bytes)
            .filter(col("so_far") <= sample_bytes)
        )
        sample = candidates.join(
            broadcast(within_budget), "doc_id", "left_semi"
        ).withColumn("text", make_valid_utf8("text"))
        sample = sample.toArrow().sort_by("doc_id")
    return train(sample["text"], sample["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and a ``predicted`` label that is 1 when the score is at least 0.5.

    The score is based on the two most toxic sentences in the text, so clean sentences do not dilute it.
    No shuffle is needed, and the model's size is bounded by its landmarks. Rows are scored independently, so
    duplicate rows get the same score and nulls in other columns have no effect. Null, empty or blank text
    scores 0. Empty input returns an empty result.
    """

    @arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(model)
        for texts in columns:
            batches = split_text_batches([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate([scorer.scores(batch["text"]) for batch in batches])
            )

    # Marked non-deterministic only to stop Spark from evaluating the UDF twice when the result is filtered.
    scored = docs.withColumn(
        "score", score.asNondeterministic()(make_valid_utf8("text"))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
