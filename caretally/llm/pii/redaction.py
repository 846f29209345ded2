"""Selecting and replacing the personal data in documents. All of it is built-in functions, and nothing is shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    exp,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from caretally.llm.pii.features import features
from caretally.llm.pii.generators import (
    RULE_BASED_KINDS,
    GENERATORS,
    find_candidate_spans,
)
from caretally.llm.pii.model import SpanModel
from caretally.llm.spans import bind, max_preceding_ends, redact
from caretally.llm.tables import with_column_evaluated_once, select_texts


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Give each row's ``doc_id``, its ``spans`` and its ``redacted`` text.

    A span has ``start``, ``kind``, ``end`` and ``probability``; they are sorted by start, then by the order of the
    generators. E-mail addresses, IP addresses, card numbers and international phone numbers that pass their checks
    always count, with probability 1. The model adds the other kinds, unless another span already covers them.

    A null text counts as empty. Texts of any length are scanned whole. Every row gives one row, also if its id is
    null or repeated; an empty table gives none. Other columns are ignored.
    """
    rows = with_column_evaluated_once(
        select_texts(docs),
        "proposed",
        find_candidate_spans(col("text"), model.context_chars),
    )
    rows = rows.withColumn(
        "inputs",
        transform("proposed", lambda span: when(~_is_rule_based(span), features(span))),
    )
    margins = expr(
        f"transform(inputs, feature -> IF(feature IS NULL, NULL, {model.trees.sql('feature')}))"
    )
    rows = with_column_evaluated_once(
        rows,
        "spans",
        _drop_covered_spans(_filter_by_threshold(col("proposed"), margins, model)),
    )
    return rows.select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )


def _is_rule_based(span: Column) -> Column:
    return span["kind"].isin(*RULE_BASED_KINDS)


def _filter_by_threshold(proposed: Column, margins: Column, model: SpanModel) -> Column:
    """The spans that reach their thresholds, in an order in which a span follows those that cover it."""
    thresholds = map_from_arrays(
        lit(list(model.thresholds)), lit(list(model.thresholds.values()))
    )

    def judged(span: Column, margin: Column) -> Column:
        modelled = 1 / (
            1 + exp(-model.calibration.bias - model.calibration.scale * margin)
        )
        chosen = struct(
            span["start"].alias("start"),
            (-span["end"]).alias("negated_end"),
            array_position(
                lit([generator.kind for generator in GENERATORS]), span["kind"]
            ).alias("rank"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
            coalesce(modelled, lit(1.0)).alias("probability"),
        )
        return when(
            _is_rule_based(span)
            | (modelled >= try_element_at(thresholds, span["kind"])),
            chosen,
        )

    return sort_array(array_compact(zip_with(proposed, margins, judged)))


def _drop_covered_spans(selected: Column) -> Column:
    def uncovered(spans: Column, reach: Column) -> Column:
        return F.filter(
            spans, lambda span, at: _is_rule_based(span) | (span["end"] > reach[at])
        )

    kept = bind(
        selected,
        lambda spans: bind(
            max_preceding_ends(spans), lambda reach: uncovered(spans, reach)
        ),
    )
    ordered = sort_array(transform(kept, lambda span: span.dropFields("negated_end")))
    return transform(ordered, lambda span: span.dropFields("rank"))
