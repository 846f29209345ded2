from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, struct

from caretally.llm.bloom import BloomFilter
from caretally.llm.joins import (
    BROADCAST_BYTES,
    BLOOM_FILTER_BYTES,
    semi_join,
    skew_join,
    anti_join,
)

IDS = [None, None, 3, 3, *range(400)]
LOOKUP_IDS = [None, 3, *range(0, 600, 3)]


def split_by_membership(table, lookup_ids):
    """Return ID counts from ``semi_join`` and ``anti_join``, joining an int key against a long key."""
    left_df = table(
        [(n, 1, 1, True) for n in IDS],
        "doc_id int, block int, word_0 int, may_be_listed boolean",
    )
    lookup_df = table([(n,) for n in lookup_ids], "doc_id long").select("doc_id")
    results = semi_join(left_df, lookup_df), anti_join(left_df, lookup_df)
    assert all(df.dtypes == left_df.dtypes for df in results)
    return [Counter(row.doc_id for row in df.collect()) for df in results]


def expected_split(lookup_ids):
    return [
        Counter(n for n in IDS if (n in lookup_ids) == is_member)
        for is_member in (True, False)
    ]


@pytest.mark.parametrize("chosen", [LOOKUP_IDS, []])
def test_semi_and_anti_joins_are_complementary(table, join_plan, chosen):
    assert split_by_membership(table, chosen) == expected_split(chosen)


def test_saturated_bloom_filter_does_not_change_results(table, configure):
    configure({BROADCAST_BYTES: "0", BLOOM_FILTER_BYTES: "0"})
    assert split_by_membership(table, LOOKUP_IDS) == expected_split(LOOKUP_IDS)


def test_composite_key_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark,
):
    df = spark.range(20_000).select(
        "id", struct(lit("file"), col("id") % 7).alias("locator")
    )
    bloom_filter = BloomFilter(df.where("id < 2000"))
    passed_ids = [row.id for row in bloom_filter.passed(df).collect()]
    assert set(range(2_000)) <= set(passed_ids) and len(passed_ids) < 2_100
    assert bloom_filter.rejected(df).count() == 20_000 - len(passed_ids)


def test_skew_join_keeps_text_only_for_matched_rows(table, join_plan):
    docs_df = table(
        [(n, min(n, 5) or None, f"text {n}") for n in range(12)],
        "doc_id long, group long, text string",
    )
    groups_df = table([(5, 7)], "group long, count long").select(
        "group", col("count").alias("uses")
    )
    joined_df = skew_join(
        docs_df.select("doc_id", "group", "text"),
        groups_df,
        ["group"],
        ["doc_id"],
        "left",
        ["text"],
    )
    expected = [(n, f"text {n}", 7) if n >= 5 else (n, None, None) for n in range(12)]
    assert sorted(joined_df.select("doc_id", "text", "uses").collect()) == expected
