"""Check operators against brute force, with thresholds low enough to exercise the hot-key code paths.

All names and deliberately misspelt strings are synthetic.
"""

import random
from datetime import date, timedelta
from itertools import groupby, product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from caretally.operators import joins
from caretally.operators.aggregates import roll_up_units, pivot_values_by_source
from caretally.operators.changes import apply_changes, diff_snapshots
from caretally.operators.components import connected_components, resolve_roots
from caretally.operators.dedupe import first_per_key, mark_first
from caretally.operators.edit_distance import find_fuzzy_pairs
from caretally.operators.frames import literal_table
from caretally.operators.hot_keys import find_frequent_values, build_hot_key_predicate
from caretally.operators.joins import having_key_in, match_rows, with_surrounding_events
from caretally.operators.ordering import (
    top_per_group,
    filter_value_changes,
    with_sequence,
)
from tests.support import brute_force
from tests.support.comparing import assert_rows_equal

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
small_values = st.sampled_from([None, "", "a", "b"])


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_skewed_rows(count=300):
    """Generate (key, seq, value) rows, most of which have a single hot key or a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 6 + list("abcdefgh")
    return [
        (rng.choice(keys), seq, rng.choice(["x", "x", "y", None]))
        for seq in rng.sample(range(10**6), count)
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


@few_examples
@given(
    st.lists(
        st.tuples(small_values, st.integers(-99, 99), small_values),
        unique_by=lambda row: row[1],
    )
)
def test_deduplication_keeps_first_row_intact_regardless_of_partitioning(spark, rows):
    df = literal_table(spark, rows, "key string, seq long, value string").repartition(3)
    first_rows = [group[0] for group in group_by_key(rows)]
    assert_rows_equal(first_per_key(df, ["key"]), first_rows)
    marked_df = mark_first(df, ["key"]).select("key", "seq", "value", "is_first")
    assert_rows_equal(marked_df, [(*row, row in first_rows) for row in rows])


@few_examples
@given(
    st.dictionaries(small_values, small_values),
    st.dictionaries(small_values, small_values),
)
def test_applying_snapshot_diff_reproduces_new_snapshot(spark, old, new):
    old_df, new_df = (
        literal_table(spark, snapshot.items(), "key string, value string")
        for snapshot in (old, new)
    )
    changes_df = diff_snapshots(old_df, new_df, ["key"])
    assert changes_df.count() == len({key for key, _ in old.items() ^ new.items()})
    assert_rows_equal(apply_changes(old_df, changes_df, ["key"]), new.items())


@pytest.mark.parametrize("hot_rows", [20, 1000], ids=["in slices", "whole"])
def test_sequences_match_with_and_without_hot_key_splitting(
    spark, many_partitions, hot_rows
):
    rows = generate_skewed_rows()
    df = literal_table(spark, rows, "key string, seq long, value string")
    assert (build_hot_key_predicate(df, ["key"], hot_rows) is None) == (
        hot_rows == 1000
    )

    numbered_df = with_sequence(df, ["key"], ["seq"], ["seq"], hot_rows)
    expected = []
    for group in group_by_key(rows):
        padded_seqs = [None, *(seq for _, seq, _ in group), None]
        expected += [
            (
                padded_seqs[position],
                position,
                padded_seqs[position - 1],
                padded_seqs[position + 1],
            )
            for position in range(1, len(group) + 1)
        ]
    assert_rows_equal(
        numbered_df.select("seq", "position", "previous.seq", "following.seq"), expected
    )

    changes_df = filter_value_changes(df, ["key"], ["seq"], "value", hot_rows)
    expected = []
    for group in group_by_key(rows):
        run_starts = [next(run)[1] for _, run in groupby(group, lambda row: row[2])]
        expected += [
            (seq, position, next_seq)
            for position, (seq, next_seq) in enumerate(
                zip(run_starts, [*run_starts[1:], None]), 1
            )
        ]
    assert_rows_equal(changes_df.select("seq", "position", "following.seq"), expected)


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_rows_per_group(spark, limit):
    df = spark.range(4000).select((col("id") % 2).alias("key"), "id")
    expected = [
        (key, 3998 + key - 2 * index, index + 1)
        for key in (0, 1)
        for index in range(limit)
    ]
    assert_rows_equal(top_per_group(df, ["key"], [desc("id")], limit), expected)


@pytest.mark.parametrize("how", ["left", "full"])
@pytest.mark.parametrize("tile_rows", [4, 1000], ids=["tiled", "plain"])
def test_many_to_many_join_matches_with_and_without_tiling(
    spark, many_partitions, how, tile_rows
):
    left_rows = list(
        enumerate(
            [None] * 15
            + ["hot left"] * 20
            + ["hot right", "alone", "pair"]
            + ["hot alone"] * 9
        )
    )
    right_rows = list(
        enumerate(
            [None] * 11 + ["hot right"] * 30 + ["hot left", "pair", "pair", "other"]
        )
    )
    expected = [
        (key, a, b, "both")
        for (a, key), (b, right_key) in product(left_rows, right_rows)
        if key == right_key
    ]
    matched_keys = {key for key, *_ in expected}
    expected += [
        (key, a, None, "left_only") for a, key in left_rows if key not in matched_keys
    ]
    expected += [
        (key, None, b, "right_only")
        for b, key in right_rows
        if key not in matched_keys and how == "full"
    ]

    input_dfs = literal_table(spark, left_rows, "a long, key string"), literal_table(
        spark, right_rows, "b long, key string"
    )
    assert_rows_equal(
        match_rows(*input_dfs, ["key"], ("a", "b"), how, tile_rows).select(
            "key", "a", "b", "match"
        ),
        expected,
    )


def test_event_on_probe_date_counts_as_preceding(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(6)]
    probes_df = literal_table(
        spark,
        [(None, days[n]) for n in (0, 1, 3, 5)] + [("a", days[2])],
        "key string, day date",
    )
    events_df = literal_table(
        spark, [(None, days[1]), (None, days[4])], "key string, day date"
    )
    result_df = with_surrounding_events(probes_df, events_df, ["key"], "day").select(
        "day", "before.day", "after.day"
    )
    expected = [
        (days[0], None, days[1]),
        (days[1], days[1], days[4]),
        (days[3], days[1], days[4]),
        (days[5], days[4], None),
    ]
    assert_rows_equal(result_df, [*expected, (days[2], None, None)])


def test_long_chains_and_hubs_each_form_one_connected_component(spark, many_partitions):
    rng = random.Random(2)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)] + [
        ("hub", f"spoke{n}") for n in range(100)
    ]
    edges += [(str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(90)] + [
        ("loop", "loop")
    ]
    labels = connected_components(
        literal_table(spark, edges, "a string, b string"), chunk_edges=25
    ).collect()
    assert brute_force.groups(labels) == brute_force.components(edges)
    assert len(labels) == len({node for node, _ in labels})


def generate_similar_texts(seed, count):
    """Generate strings, from empty to long, that are similar enough to share most signatures."""
    rng = random.Random(seed)
    texts = {"", "ё", "😀" * 300}
    while len(texts) < count:
        letters = list(rng.choice(["аб", "абаб б", "Ёлкин Иван Ильич", "😀" * 300]))
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(letters))
            letters[index : index + rng.randint(0, 1)] = rng.choice(["", "а", "б", " "])
        if len(letters) < 100 or rng.random() < 0.1:
            texts.add("".join(letters))
    return sorted(texts)


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"), [(1, 3), (2, 12), (2, 10_000), (3, 10_000)]
)
def test_fuzzy_join_finds_all_pairs_within_max_distance(
    spark, max_distance, crowd_size
):
    left_rows, right_rows = (
        [(n % 2, text) for n, text in enumerate(generate_similar_texts(seed, 90))]
        for seed in (3, 4)
    )
    same_day_pairs = (
        (day, a, b)
        for (day, a), (right_day, b) in product(left_rows, right_rows)
        if day == right_day
    )
    distances = (
        (day, a, b, brute_force.edit_distance(a, b)) for day, a, b in same_day_pairs
    )
    expected = [pair for pair in distances if 0 < pair[3] <= max_distance]

    input_dfs = (
        literal_table(spark, side, "day int, name string")
        for side in (left_rows, right_rows)
    )
    pairs_df = find_fuzzy_pairs(*input_dfs, "name", max_distance, ["day"], crowd_size)
    assert len(expected) > 50
    assert_rows_equal(
        pairs_df.select("day", "left_text", "right_text", "distance"), expected
    )


def test_resolves_root_for_every_node_in_deep_tree(spark):
    edges = [(n, n - 1) for n in range(1, 40)] + [(100, 100), (101, 100), (102, 101)]
    roots_df = resolve_roots(
        literal_table(spark, edges, "node int, parent int"), "node", "parent"
    )
    assert_rows_equal(roots_df, [(node, 0 if node < 100 else 100) for node, _ in edges])


@pytest.mark.parametrize("limit", [0, 10**6], ids=["shuffled", "broadcast"])
def test_semi_join_finds_batch_keys_with_and_without_broadcast(
    spark, monkeypatch, capsys, limit
):
    monkeypatch.setattr(joins, "BROADCAST_KEY_BYTES", limit)
    days = [
        None,
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2024, 1, 3),
        date(2024, 1, 4),
    ]
    batch_keys = [(None, None), ("a", days[1]), ("b", days[3])]
    stored_df = literal_table(
        spark, product([None, "a", "b"], days), "key string, day date"
    )
    matched_df = having_key_in(
        stored_df,
        literal_table(spark, batch_keys * 2, "key string, day date"),
        ["key", "day"],
    )
    matched_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit > 0)
    assert_rows_equal(matched_df, batch_keys)


def test_finds_frequent_values_in_high_cardinality_column(spark):
    value = (
        when(col("id") % 100 == 7, -1)
        .when(col("id") >= 19_801, -2)
        .otherwise(col("id"))
    )
    assert_rows_equal(
        find_frequent_values(spark.range(20_000).select(value.alias("v")), "v", 0.01),
        [(-1, 200, 20_000)],
    )


def test_rollup_distinguishes_total_row_from_unit_with_same_name(spark):
    counts_df = literal_table(
        spark,
        [("Итого", 1, 2), ("А", 3, None)],
        "unit string, numerator long, denominator long",
    )
    assert_rows_equal(
        roll_up_units(counts_df),
        [("Итого", False, 1, 2), ("А", False, 3, None), ("Итого", True, 4, 2)],
    )
    assert_rows_equal(roll_up_units(counts_df.limit(0)), [("Итого", True, 0, 0)])


def test_pivots_values_from_multiple_source_tables(spark):
    tables = {
        f"t{n}": literal_table(
            spark, [("shared", n), (f"own{n}", n)], "key string, pct long"
        )
        for n in range(4)
    }
    single_source_rows = [
        (f"own{n}", *(n if column == n else None for column in range(4)))
        for n in range(4)
    ]
    assert_rows_equal(
        pivot_values_by_source(tables, ["key"]),
        [("shared", 0, 1, 2, 3), *single_source_rows],
    )
