"""Train the classifier that decides which candidate spans are PII."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, explode, xxhash64

from caretally.llm.calibration import Calibration
from caretally.llm.pii.boosting import BoostedTrees
from caretally.llm.pii.features import features
from caretally.llm.pii.generators import MODEL_BASED_KINDS, find_candidate_spans
from caretally.llm.tables import text_or_empty

MAX_EXAMPLES = 50_000
CONTEXT_CHARS = 40
_MIN_THRESHOLD = 0.5
_CERTAIN_MARGIN = 10.0


class SpanModel(NamedTuple):
    """A span classifier: boosted trees, their margin calibration and per-kind probability thresholds for redaction."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]
    context_chars: int


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.95,
    max_examples: int = MAX_EXAMPLES,
    context_chars: int = CONTEXT_CHARS,
) -> SpanModel:
    """Train on rows of ``text`` and labelled ``spans``. A candidate is PII if its midpoint lies in a labelled span.

    At most ``max_examples`` candidates are sampled by hash. The trees are trained on two thirds of the texts. The
    held-out third is used to calibrate them and to pick each kind's lowest threshold that meets ``precision``, with
    a floor of 0.5. Features use ``context_chars`` characters on either side of a span; a value in a list uses the
    context before the list.

    If the candidates do not include both classes, the model is constant: it accepts every span if all candidates
    were PII, and otherwise (including for empty input) accepts none.
    """
    candidate = explode(find_candidate_spans(text_or_empty(), context_chars))
    candidates_df = examples.select(
        "spans", xxhash64("text").alias("draw"), candidate.alias("it")
    )
    midpoint = (col("it.start") + col("it.end")) / 2
    is_pii = exists(
        "spans", lambda span: (span["start"] < midpoint) & (midpoint < span["end"])
    )
    sample_df = (
        candidates_df.where(col("it.kind").isin(*MODEL_BASED_KINDS))
        .orderBy("draw", "it")
        .limit(max_examples)
    )
    is_held_out = col("draw") % 3 == 0
    rows = sample_df.select(
        "it.kind", features(col("it")), is_pii.eqNullSafe(True), is_held_out
    ).collect()
    if len(classes := {label for _, _, label, _ in rows}) < 2:
        trees = BoostedTrees(
            (_CERTAIN_MARGIN if True in classes else -_CERTAIN_MARGIN,)
        )
        return SpanModel(
            trees,
            Calibration(0.0, 1.0),
            dict.fromkeys(MODEL_BASED_KINDS, _MIN_THRESHOLD),
            context_chars,
        )
    kinds, inputs, labels, held_out = map(np.array, zip(*rows, strict=True))

    trees = BoostedTrees.fit(inputs[~held_out], labels[~held_out])
    kinds, margins, labels = (
        kinds[held_out],
        trees.margins(inputs[held_out]),
        labels[held_out],
    )
    calibration = Calibration(bias=0.0, scale=1.0).refitted(margins, labels)
    probabilities = calibration.probability(margins)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in MODEL_BASED_KINDS
    }
    return SpanModel(trees, calibration, thresholds, context_chars)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(_MIN_THRESHOLD, 1, 0.01):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0
