"""Unsupervised estimation of Fellegi-Sunter match weights.

The u probabilities (level frequencies among non-matches) are estimated from random pairs. The m probabilities
(among matches) are fitted by expectation-maximisation on the candidate pairs, which Spark first aggregates to one
count per comparison pattern. The number of patterns is bounded by the fields compared, not by the data size.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from caretally.models.linkage.candidates import (
    BLOCKING_KEYS,
    CHANCE_BIT,
    DETAILS,
    INITIAL_OF,
    LEVEL_NAMES,
    LEVELS,
    SAME,
    UNKNOWN,
)

# Prior m probabilities by comparison level, and the prior's strength as a pseudo-count of pairs.
_INITIAL_MATCH_PROBS = np.array([0.0, 0.05, 0.05, 0.9])
_PRIOR_PAIR_COUNT = 2
_NON_MATCH_PRIOR = np.array([0.0, 1.0, 0.1, 0.1])
_EM_ITERATIONS = 50


class MatchWeights:
    """The m probabilities (``matched``) and u probabilities (``strangers``) for each field and comparison level."""

    def __init__(self, pairs: DataFrame):
        """Fit the weights to the output of ``candidates.generate_candidate_pairs``."""
        patterns = np.array(
            sorted(pairs.groupBy("keys", *DETAILS).count().collect()), dtype=np.int64
        )
        patterns = patterns.reshape(-1, len(DETAILS) + 2)
        keys = patterns[:, 0]
        levels = patterns[:, 1:-1]
        counts = patterns[:, -1]

        is_random = keys & CHANCE_BIT > 0
        self.strangers = _normalize_level_counts(
            _count_weighted_levels(levels[is_random], counts[is_random])
            + _NON_MATCH_PRIOR
        )
        self.matched = _normalize_level_counts(
            np.tile(_INITIAL_MATCH_PROBS, (len(DETAILS), 1))
        )

        # Pairs agree on their blocking key by construction, so mask those fields during training.
        blocks = []
        for index, key in enumerate(BLOCKING_KEYS):
            is_key_field = np.isin(
                DETAILS,
                [*key, *(INITIAL_OF[name] for name in key if name in INITIAL_OF)],
            )
            has_key = keys & (1 << index) > 0
            blocks.append(
                (np.where(is_key_field, UNKNOWN, levels[has_key]), counts[has_key])
            )
        self._maximise(blocks)

    def _maximise(self, blocks: list[tuple[np.ndarray, np.ndarray]]) -> None:
        prior_odds = np.ones(len(blocks))
        for _ in range(_EM_ITERATIONS):
            likelihood_ratios = self.matched / self.strangers
            level_counts = _INITIAL_MATCH_PROBS * _PRIOR_PAIR_COUNT
            for index, (levels, counts) in enumerate(blocks):
                odds = prior_odds[index] * likelihood_ratios[
                    np.arange(len(DETAILS)), levels
                ].prod(axis=1)
                expected_matches = counts * odds / (1 + odds)
                prior_odds[index] = (expected_matches.sum() + 1) / (
                    counts.sum() - expected_matches.sum() + 1
                )
                level_counts = level_counts + _count_weighted_levels(
                    levels, expected_matches
                )
            self.matched = _normalize_level_counts(level_counts)

    def probability(self, person_count: int, profile_count: int) -> Column:
        """Return a pair's match probability given ``person_count`` people. Matches on rare surnames weigh more."""
        likelihood_ratios = self.matched / self.strangers
        bayes_factors = {
            name: get(lit(row.tolist()), name)
            for name, row in zip(DETAILS, likelihood_ratios)
        }
        surname_factor = (
            float(self.matched[DETAILS.index("surname"), SAME])
            * profile_count
            / col("namesakes")
        )
        bayes_factors["surname"] = when(
            col("surname") == SAME, surname_factor
        ).otherwise(bayes_factors["surname"])
        odds = lit(1 / max(person_count, 1))
        for factor in bayes_factors.values():
            odds *= factor
        return 1 - 1 / (1 + odds)

    def rows(self) -> list[tuple[str, str, float, float]]:
        """Return the weights as (field, level, m probability, u probability) tuples."""
        return [
            (
                name,
                label,
                float(self.matched[index, level]),
                float(self.strangers[index, level]),
            )
            for index, name in enumerate(DETAILS)
            for level, label in LEVEL_NAMES.items()
        ]


def _count_weighted_levels(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(column, weights, len(LEVELS)) for column in levels.T])


def _normalize_level_counts(level_counts: np.ndarray) -> np.ndarray:
    """Normalise each field's known levels to sum to 1. ``UNKNOWN`` is set to 1 so that it does not affect the odds."""
    probabilities = level_counts / np.delete(level_counts, UNKNOWN, axis=1).sum(
        axis=1, keepdims=True
    )
    probabilities[:, UNKNOWN] = 1
    return probabilities
