"""Tests for the edit-distance join's shuffle volume and edge cases. All names and typos are synthetic."""

from itertools import product

import pytest

from caretally.operators import edit_distance
from caretally.operators.frames import literal_table
from tests.support import brute_force
from tests.support.comparing import assert_rows_equal


def test_emits_few_signatures_and_no_candidates_for_shared_suffix_alone(
    spark, monkeypatch
):
    counts = []
    generate_candidates = edit_distance._candidates

    def generate_and_count(probes_df, index_df, *limits):
        candidates_df = generate_candidates(probes_df, index_df, *limits)
        counts.append(
            (
                probes_df.count(),
                index_df.count(),
                candidates_df.select("_is_left", "_id").distinct().count(),
            )
        )
        return candidates_df

    monkeypatch.setattr(edit_distance, "_candidates", generate_and_count)
    surnames = ["ЁЛКИН"], ["ЕЛКИН", "ЖУКОВ", "ПАШУТ", "ГРОЗД"]
    input_dfs = (
        literal_table(spark, [(f"{name} ИВАН ИЛЬИЧ",) for name in side], "name string")
        for side in surnames
    )
    assert_rows_equal(
        edit_distance.find_fuzzy_pairs(*input_dfs, "name", 2),
        [("ЁЛКИН ИВАН ИЛЬИЧ", "ЕЛКИН ИВАН ИЛЬИЧ", 1)],
    )
    assert counts == [(19, 3 * 4, 2)]


@pytest.mark.parametrize(("max_distance", "crowd_size"), [(1, 2), (2, 2), (2, 128)])
def test_fuzzy_pairs_match_brute_force_for_null_short_and_duplicate_values(
    spark, max_distance, crowd_size
):
    short_texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("аб", repeat=length)
    ]
    # The question mark flips the sign of the character hash, and both characters of "Pѐ" flip the same bit.
    texts = [
        None,
        *short_texts,
        " ",
        "?",
        "а?б",
        "Pѐ",
        "ѐP",
        "😀",
        "а😀б",
        "а😁б\n",
        "абвгде",
        "абвгдеж",
        "xбвгдy",
        "едгвба",
    ]
    rows = [(7, day, text) for day in (1, None) for text in [*texts, "абвгде"]]
    non_null_texts = [text for _, day, text in rows if day and text is not None]
    distances = (
        (7, 7, 1, a, b, brute_force.edit_distance(a, b))
        for a, b in product(non_null_texts, non_null_texts)
    )

    input_dfs = (
        literal_table(spark, rows, f"{seq_column} int, day int, name string")
        for seq_column in ("left_seq", "right_seq")
    )
    pairs_df = edit_distance.find_fuzzy_pairs(
        *input_dfs, "name", max_distance, ["day"], crowd_size
    )
    assert_rows_equal(
        pairs_df.select(
            "left_seq", "right_seq", "day", "left_text", "right_text", "distance"
        ),
        [pair for pair in distances if 0 < pair[-1] <= max_distance],
    )
