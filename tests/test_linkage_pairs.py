"""Check linkage candidate pairs against brute force, and bound the rows materialized to generate them.

All names and numbers are synthetic.
"""

import random
from collections import Counter, defaultdict
from datetime import date
from functools import partial
from itertools import product

import pytest

from caretally.models.linkage import candidates
from caretally.models.linkage.candidates import (
    BLOCKING_KEYS,
    DETAILS,
    INITIAL_OF,
    generate_candidate_pairs,
    generate_fallback_pairs,
)
from caretally.operators import components
from caretally.operators.frames import literal_table
from caretally.operators.packing import apply_with_packed_columns
from caretally.operators.sieve import Sieve
from caretally.runtime import materialize_as_table
from tests.support.comparing import assert_rows_equal


def build_profile_table(spark, profiles):
    rows = [
        (profile_id, profile_id, *map(attributes.get, DETAILS))
        for profile_id, attributes in enumerate(profiles)
    ]
    return literal_table(
        spark,
        rows,
        "profile long, rank long, " + ", ".join(f"{name} string" for name in DETAILS),
    )


def generate_similar_profiles():
    rng = random.Random(4)
    choices = {
        "surname": [None, "ЛИ", "ЛИ", "ЛИ", "ЛИ", "ЛЮ", "ЯНОВСКИЙ"],
        "birth_year": [None, "1950", "1950", "1951"],
        "org_id": [None, "1", "2"],
        "record_no": [None, *map(str, range(40))],
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(150)
    ]


def group_by_blocking_key(profiles, profile_ids, key):
    blocks = defaultdict(list)
    for profile_id in profile_ids:
        blocks[tuple(map(profiles[profile_id].get, key))].append(profile_id)
    return [block for values, block in blocks.items() if None not in values]


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each intermediate table that linkage materializes."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize_as_table(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (candidates, components):
        monkeypatch.setattr(module, "materialize_as_table", materialize_and_count)
    return row_counts


@pytest.mark.parametrize("hot_rows", [15, 10**6], ids=["hot blocks", "usual blocks"])
def test_pairs_each_profile_with_top_ranked_profile_per_block(spark, hot_rows):
    profiles = generate_similar_profiles()
    surnames = [attributes["surname"] for attributes in profiles]
    surname_counts = Counter(surnames)

    def get_comparison_level(*pair):
        if None in pair:
            return candidates.UNKNOWN
        if pair[0] == pair[1]:
            return candidates.SAME
        return candidates.DIFFERENT if "ЯНОВСКИЙ" in pair else candidates.NEAR

    expected = [
        (
            profile_id,
            block[-1],
            1 << index,
            surname_counts[surnames[profile_id]],
            get_comparison_level(surnames[profile_id], surnames[block[-1]]),
        )
        for index, key in enumerate(BLOCKING_KEYS)
        for block in group_by_blocking_key(profiles, range(len(profiles)), key)
        for profile_id in block[:-1]
    ]
    pairs_df = generate_candidate_pairs(
        build_profile_table(spark, profiles), len(profiles), hot_rows
    )
    assert_rows_equal(
        pairs_df.select("profile", "anchor", "keys", "namesakes", "surname"), expected
    )


def test_fallback_pairs_are_exact_with_saturated_bloom_filters(spark, monkeypatch):
    monkeypatch.setattr(candidates, "Sieve", partial(Sieve, max_pages=1))
    profiles = generate_similar_profiles()
    max_block_size = 20
    linked_ids = range(0, len(profiles), 3)

    def generate_block_pairs(block, remaining_columns):
        if len(block) <= max_block_size:
            return set(product(block, block))
        pairs = {(profile_id, block[-1]) for profile_id in block}
        for index, name in enumerate(remaining_columns):
            pairs.update(
                *(
                    generate_block_pairs(sub_block, remaining_columns[index + 1 :])
                    for sub_block in group_by_blocking_key(profiles, block, [name])
                )
            )
        return pairs

    expected = set()
    for key in BLOCKING_KEYS:
        remaining_columns = [
            name for name in DETAILS if name not in (*key, *map(INITIAL_OF.get, key))
        ]
        expected.update(
            *(
                generate_block_pairs(block, remaining_columns)
                for block in group_by_blocking_key(profiles, range(len(profiles)), key)
            )
        )
    pairs_df = generate_fallback_pairs(
        build_profile_table(spark, profiles),
        literal_table(spark, zip(linked_ids), "profile long"),
        max_block_size,
    )
    assert_rows_equal(
        pairs_df,
        [
            (profile_id, anchor)
            for profile_id, anchor in expected
            if profile_id < anchor and profile_id not in linked_ids
        ],
    )


def test_fully_linked_blocks_are_not_rematerialized(spark, stored_rows):
    profiles_df = build_profile_table(
        spark,
        [
            {"surname": f"ЛИ{profile_id // 2}", "birth_year": "1950"}
            for profile_id in range(400)
        ],
    )
    assert_rows_equal(
        generate_fallback_pairs(profiles_df, profiles_df.where("profile > 0")), [(0, 1)]
    )
    assert sum(stored_rows) < 40


def test_root_resolution_excludes_leaves_from_iterations(spark, stored_rows):
    edges = [(node, node - 1) for node in range(1, 5)] + [
        (leaf, 4) for leaf in range(5, 400)
    ]
    roots_df = components.resolve_roots(
        literal_table(spark, edges, "node int, parent int"), "node", "parent"
    )
    assert_rows_equal(roots_df, [(node, 0) for node, _ in edges])
    assert sum(stored_rows) < 40


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key % 10 = 0")
    bloom_filter = Sieve(keys_df, ["key"])
    passing_count = bloom_filter.passing(df).count()
    assert (
        bloom_filter.held_back(keys_df).isEmpty()
        and bloom_filter.held_back(keys_df.selectExpr("int(key) AS key")).isEmpty()
    )
    assert (
        passing_count < 2_400
        and passing_count + bloom_filter.held_back(df).count() == 20_000
    )


def test_column_packing_round_trips_values(spark):
    texts = [None, "", " ", "Ли", "\x1e", "\x1f", "\x1e0", "\x1e1\x1f\x1e"]
    rows = list(
        product(
            texts,
            [None, -(2**63)],
            [None, date(1, 1, 1), date(2024, 2, 29)],
            [None, True],
            texts,
        )
    )
    df = literal_table(
        spark, rows, "first string, number long, day date, flag boolean, last string"
    )
    assert_rows_equal(
        apply_with_packed_columns(
            df, df.columns, lambda packed_df: packed_df.repartition(2)
        ),
        rows,
    )
