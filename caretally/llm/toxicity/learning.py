"""Learn corpus-specific offensive terms and calibrate the grammar's weights from labelled documents."""

import math
from heapq import heappop, heappush

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    flatten,
    greatest,
    isnull,
    lead,
    least,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from caretally.llm.joins import materialize_with_broadcast_hint
from caretally.llm.tables import select_texts
from caretally.llm.toxicity.grammar import RUDENESS_WEIGHTS, Symbol
from caretally.llm.toxicity.lexicon import (
    ENGLISH_VOCABULARY,
    STEM_LENGTHS,
    STEM_WILDCARD,
    Lexicon,
)
from caretally.llm.toxicity.model import ToxicityModel, abusive_clauses, evidence
from caretally.runtime import materialize_as_table

MAX_EXAMPLES = 20_000

# Minimum share of a term's occurrences that must be toxic. An occurrence is one distinct word in one example.
_MIN_SHARE = {Symbol.INSULT: 0.95, Symbol.JIBE: 0.65}
_MIN_EXAMPLES = 3
# Limits on the terms and (approximately) the occurrences held in memory at once. Neither affects the fitted model.
_SHORTLIST_TERMS = 5_000
_SHORTLIST_USES = 1_000_000
# Minimum log-likelihood ratio for a term to be significant, given the large number of terms tested.
_MIN_SURPRISE = 10
# Round scores before comparing them so that floating-point summation order does not break ties.
_DECIMALS = 6
# An occurrence's weight is multiplied by this factor for each offensive term already found in its example.
_DISCOUNT = 0.2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_occurrences_per_example: int = 4,
) -> ToxicityModel:
    """Extend the default model using ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled rows are sampled by id hash. Null labels and labels with no matching document
    are ignored, and texts are deduplicated. The default model is returned unless both classes are present.
    Each toxic example contributes at most ``max_occurrences_per_example`` occurrences to a stem, so that one long
    document cannot dominate its score. Non-toxic occurrences are not capped.
    """
    sampled_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    sampled_labels = sampled_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "toxic"
    ).limit(max_examples)
    examples = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    examples = materialize_as_table(
        examples.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel()

    lexicon = Lexicon(
        ENGLISH_VOCABULARY
        | _select_terms(
            _find_candidate_terms(examples, max_occurrences_per_example), base_rate
        )
    )
    scored_examples = examples.select(
        evidence(abusive_clauses(examples, lexicon)),
        "toxic",
        xxhash64("text").alias("draw"),
    )
    # A labelled id can match any number of texts, so apply the limit again.
    scored_examples = (
        scored_examples.orderBy("draw", "toxic")
        .limit(max_examples)
        .drop("draw")
        .collect()
    )
    return ToxicityModel(
        lexicon,
        ToxicityModel.calibration.refitted(*zip(*sorted(scored_examples), strict=True)),
    )


def _explode_terms(word: Column) -> Column:
    stems = (
        when(length(word) >= size, concat(word.substr(1, size), lit(STEM_WILDCARD)))
        for size in STEM_LENGTHS
    )
    return explode(array(word, *stems)).alias("term")


def _find_candidate_terms(
    examples: DataFrame, max_occurrences_per_example: int
) -> DataFrame:
    """Return the words and stems that occur mostly in toxic examples, with the example ids of those occurrences."""
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"\p{L}++"), 0)
    )
    occurrences = examples.select(
        "doc_id", "toxic", explode(distinct_words).alias("word")
    )
    word_counts = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("total")
    )
    term_counts = (
        word_counts.select(_explode_terms(col("word")), "toxic", "total")
        .dropna()
        .groupBy("term")
        .sum("toxic", "total")
    )
    term_counts = term_counts.toDF("term", "toxic", "total")
    is_candidate = col("toxic") >= greatest(
        col("total") * _MIN_SHARE[Symbol.JIBE], lit(_MIN_EXAMPLES)
    )
    candidates = materialize_with_broadcast_hint(term_counts.where(is_candidate))

    toxic_occurrences = (
        occurrences.where("toxic = 1")
        .select("doc_id", _explode_terms(col("word")))
        .join(candidates, "term")
    )
    capped_ids = array_repeat(
        "doc_id", least("count", lit(max_occurrences_per_example)).cast("int")
    )
    grouped_by_term = (
        toxic_occurrences.groupBy("term", "toxic", "total", "doc_id")
        .count()
        .groupBy("term", "toxic", "total")
    )
    term_examples = grouped_by_term.agg(
        flatten(collect_list(capped_ids)).alias("ids"), count("*").alias("examples")
    )
    return materialize_as_table(
        term_examples.where(col("examples") >= _MIN_EXAMPLES).drop("examples")
    )


def _select_terms(candidates: DataFrame, base_rate: float) -> dict[str, Symbol]:
    """Greedily select terms that cover the toxic examples, to avoid words that merely co-occur with offensive ones.

    Candidates already known to be offensive are selected first. Ties go to the most specific term.

    Terms are selected from a shortlist while they rank at or above its cutoff. Selecting a term never increases a
    score, so no term outside the shortlist can rank higher. All candidates are then re-ranked, and this repeats
    until none reaches the minimum log-likelihood ratio.
    """
    term = col("term")
    known_terms = candidates.where(
        term.isin(
            [
                word
                for word, symbol in ENGLISH_VOCABULARY.items()
                if symbol in RUDENESS_WEIGHTS
            ]
        )
    )
    selected = {
        candidate.term: _classify_term(candidate)
        for candidate in sorted(known_terms.drop("ids").collect())
    }
    while shortlist := _collect_top_candidates(candidates, list(selected), base_rate):
        is_complete = any(candidate.is_last for candidate in shortlist)
        selected = _extend_selected_terms(selected, shortlist, is_complete, base_rate)
        if is_complete:
            break
    return selected


def _collect_top_candidates(
    candidates: DataFrame, selected: list[str], base_rate: float
) -> list[Row]:
    """Collect the top eligible candidates, with the remaining weight of each of their ``ids`` in ``unexplained``.

    ``is_last`` marks the final candidate in the full ranking.
    """
    term = col("term")
    selected_array = lit(selected).cast("array<string>")
    example_weights = candidates.where(term.isin(selected)).select(
        explode(array_distinct("ids")).alias("id")
    )
    example_weights = example_weights.groupBy("id").agg(
        F.pow(lit(_DISCOUNT), count("*")).alias("unexplained")
    )

    def explode_with_weights(terms: DataFrame) -> DataFrame:
        occurrences = terms.withColumn("id", explode("ids")).drop("ids")
        return occurrences.join(broadcast(example_weights), "id", "left").fillna(
            {"unexplained": 1.0}
        )

    overlaps_selected = exists(
        selected_array,
        lambda other: _is_stem_of(term, other) | _is_stem_of(other, term),
    )
    eligible = candidates.where(
        ~term.isin([*ENGLISH_VOCABULARY, *selected]) & ~overlaps_selected
    )
    term_stats = (
        explode_with_weights(eligible)
        .groupBy("term", "toxic", "total")
        .agg(F.sum("unexplained").alias("left"), count("*"))
    )
    term_stats = term_stats.toDF("term", "toxic", "total", "left", "uses")
    score = _log_likelihood_ratio_column(
        col("left"), col("total") - col("toxic"), base_rate
    )
    scored_terms = term_stats.withColumn("surprise", F.round(score, _DECIMALS)).where(
        col("surprise") >= _MIN_SURPRISE
    )

    sort_keys = (desc("surprise"), term.endswith(STEM_WILDCARD), -length(term), term)
    rank_window = Window.orderBy(*sort_keys)
    within_limits = (row_number().over(rank_window) <= _SHORTLIST_TERMS) & (
        F.sum("uses").over(rank_window) - col("uses") < _SHORTLIST_USES
    )
    top_terms = scored_terms.orderBy(*sort_keys).limit(_SHORTLIST_TERMS + 1)
    top_terms = top_terms.select(
        "term",
        isnull(lead(term).over(rank_window)).alias("is_last"),
        within_limits.alias("fits"),
    )
    top_occurrences = explode_with_weights(
        candidates.join(broadcast(top_terms.where("fits")), "term")
    )
    occurrence_list = collect_list(struct("id", "unexplained")).alias("uses")
    group_cols = ("term", "toxic", "total", "is_last")
    return (
        top_occurrences.groupBy(*group_cols)
        .agg(occurrence_list)
        .select(*group_cols, col("uses.id").alias("ids"), "uses.unexplained")
        .collect()
    )


def _extend_selected_terms(
    selected: dict[str, Symbol],
    shortlist: list[Row],
    is_complete: bool,
    base_rate: float,
) -> dict[str, Symbol]:
    """Return ``selected`` extended with the shortlisted terms that are guaranteed to be the next greedy choices."""
    by_term = {candidate.term: candidate for candidate in shortlist}
    example_ids, first_indices = np.unique(
        np.concatenate([candidate.ids for candidate in shortlist]), return_index=True
    )
    example_weights = np.concatenate(
        [candidate.unexplained for candidate in shortlist]
    )[first_indices]
    example_indices = {
        term: np.sort(np.searchsorted(example_ids, candidate.ids))
        for term, candidate in by_term.items()
    }
    selected = dict(selected)

    def compute_sort_key(term: str) -> tuple:
        score = _log_likelihood_ratio(
            example_weights[example_indices[term]].sum(),
            by_term[term].total - by_term[term].toxic,
            base_rate,
        )
        return -round(score, _DECIMALS), term.endswith(STEM_WILDCARD), -len(term), term

    queue = sorted(compute_sort_key(term) for term in by_term)
    cutoff_key = queue[-1]
    while queue and (is_complete or queue[0] <= cutoff_key):
        queued_key = heappop(queue)
        term = queued_key[-1]
        if (current_key := compute_sort_key(term)) != queued_key:
            if current_key[0] <= -_MIN_SURPRISE:
                heappush(queue, current_key)
        elif not any(_terms_overlap(term, other) for other in selected):
            selected[term] = _classify_term(by_term[term])
            example_weights[example_indices[term]] *= _DISCOUNT
    return selected


def _classify_term(candidate: Row) -> Symbol:
    return (
        Symbol.INSULT
        if candidate.toxic / candidate.total >= _MIN_SHARE[Symbol.INSULT]
        else Symbol.JIBE
    )


def _log_likelihood_ratio(
    toxic_count: float, clean_count: int, base_rate: float
) -> float:
    """Return the log-likelihood ratio of the observed toxic rate against ``base_rate``, or 0 if it is not higher."""
    toxic_rate = toxic_count / (toxic_count + clean_count) if toxic_count else 0.0
    if toxic_rate <= base_rate:
        return 0.0
    return toxic_count * math.log(toxic_rate / base_rate) + (
        clean_count * math.log((1 - toxic_rate) / (1 - base_rate))
        if clean_count
        else 0.0
    )


def _log_likelihood_ratio_column(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return ``_log_likelihood_ratio`` as a column expression."""
    toxic_rate = try_divide(toxic_count, toxic_count + clean_count)
    clean_llr = when(
        clean_count > 0, clean_count * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0.0)
    return when(
        toxic_rate > base_rate, toxic_count * log(toxic_rate / base_rate) + clean_llr
    ).otherwise(0.0)


def _is_stem_of(stem: Column, term: Column) -> Column:
    return stem.endswith(STEM_WILDCARD) & term.startswith(left(stem, length(stem) - 1))


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether either term is a stem of the other."""
    pairs = ((term, other), (other, term))
    return any(
        stem.endswith(STEM_WILDCARD) and longer_term.startswith(stem[:-1])
        for stem, longer_term in pairs
    )
