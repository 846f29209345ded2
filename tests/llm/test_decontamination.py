import random
import re

import pytest

from caretally.llm.decontamination import drop_contaminated, find_contamination
from tests.support.comparing import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window_size):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        for window in (
            item_words[start : start + window_size]
            for start in range(max(len(item_words) - window_size + 1, 1))
        ):
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


def test_contamination_matches_brute_force(table, join_plan):
    rng = random.Random(2)

    def generate_text(word_limit):
        words = rng.choices(["a", "B", "b", "é", "É", "7"], k=rng.randrange(word_limit))
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\0", "\x7f"]) for word in words
        )

    items = [(n, generate_text(12)) for n in range(25)] + [
        (100, "7"),
        (101, None),
        (102, "..."),
    ]
    docs = [(n, generate_text(60)) for n in range(80)] + [
        (200, None),
        (201, ""),
        (202, items[3][1]),
    ]
    result = find_contamination(
        table(docs),
        table(items + items[:2], ITEMS_SCHEMA),
        window_words=4,
        shingle_words=2,
    )
    assert {row[0]: row[1:4] for row in result.collect()} == {
        n: brute_force_contamination(text, items, 4) for n, text in docs
    }


def test_handles_null_and_duplicate_ids_and_match_at_end_of_long_text(table):
    docs = [
        (1, "filler " * 200_000 + TEN_WORDS.upper()),
        (2, TEN_WORDS[4:]),
        (None, TEN_WORDS),
        (3, "clean"),
        (3, f"so {TEN_WORDS}"),
    ]
    result = find_contamination(
        table(docs),
        table([(7, f"{TEN_WORDS} eleven"), (None, TEN_WORDS)], ITEMS_SCHEMA),
    ).orderBy("doc_id")
    assert result.collect() == [
        (None, 10, 10, ["7"], [(0, 10)]),
        (1, 200_010, 10, ["7"], [(200_000, 10)]),
        (2, 9, 0, [], []),
        (3, 11, 10, ["7"], [(1, 10)]),
    ]


def test_lower_threshold_tolerates_any_single_word_substitution(table):
    docs = [
        (n, TEN_WORDS.replace(word, "other"))
        for n, word in enumerate(TEN_WORDS.split())
    ]
    docs.append((10, TEN_WORDS.replace("three", "other").replace("eight", "other")))
    result = find_contamination(
        table(docs), table([(1, TEN_WORDS)], ITEMS_SCHEMA), min_percent=60
    )
    assert [row.n_hit for row in result.orderBy("doc_id").collect()] == [10] * 10 + [0]


def test_drop_contaminated_preserves_clean_rows(table):
    docs = table([(1, TEN_WORDS), (None, TEN_WORDS), (2, "clean"), (2, "clean")])
    assert (
        drop_contaminated(docs, table([(1, TEN_WORDS)], ITEMS_SCHEMA)).collect()
        == docs.where("doc_id = 2").collect()
    )


def test_null_id_rows_are_evaluated_individually(table, join_plan):
    docs = table(
        [
            (None, TEN_WORDS),
            (None, "clean"),
            (None, "also clean"),
            (None, None),
            (1, "clean"),
        ]
    )
    assert_rows_equal(
        drop_contaminated(docs, table([(1, TEN_WORDS)], ITEMS_SCHEMA)),
        docs.collect()[1:],
    )


def test_handles_empty_documents_or_benchmark(table):
    assert find_contamination(
        table([(1, TEN_WORDS)]), table([], ITEMS_SCHEMA)
    ).collect() == [(1, 10, 0, [], [])]
    assert (
        find_contamination(table([]), table([(1, TEN_WORDS)], ITEMS_SCHEMA)).count()
        == 0
    )


def test_rejects_zero_min_percent(table):
    with pytest.raises(ValueError, match="share"):
        find_contamination(table([]), table([], ITEMS_SCHEMA), min_percent=0)
