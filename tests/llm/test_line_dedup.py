"""Test line deduplication against a brute-force reference and hand-written cases."""

import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from caretally.llm.line_dedup import drop_common_lines
from tests.support.comparing import assert_rows_equal

ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def brute_force_line_dedup(rows, min_documents, min_length=1):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_MAP)

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text or ""))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_length
            or len(docs_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_random_texts_with_edge_case_lines_and_ids_match_brute_force(table, join_plan):
    rng = random.Random(0)
    alphabet = [
        "a",
        "A",
        "é",
        "É",
        "\N{KELVIN SIGN}",
        "k",
        " ",
        "\t",
        "\r",
        "\v",
        "\N{NO-BREAK SPACE}",
        "\x00",
        "😀",
    ]
    texts = [
        None,
        "",
        *(
            "".join(rng.choices([*alphabet, *"\n" * 6], k=rng.randint(1, 30)))
            for _ in range(200)
        ),
    ]
    rows = [(rng.choice([None, -1, n, n]), rng.choice(texts)) for n in range(300)]
    for min_documents, min_length in ((4, 1), (2, 2), (3, 0)):
        cleaned_df = drop_common_lines(table(rows), min_documents, min_length)
        assert_rows_equal(
            cleaned_df, brute_force_line_dedup(rows, min_documents, min_length)
        )


def test_document_frequency_ignores_repeated_lines_and_duplicate_rows(table):
    rows = [
        (1, "Menu\n\nown \nmenu"),
        (2, " MENU\r\n\npair"),
        (3, "menu"),
        *[(4, "pair\npair\n")] * 3,
        (5, None),
    ]
    expected = [
        (1, "\nown ", 4, 2),
        (2, "\npair", 3, 1),
        (3, "", 1, 1),
        *[(4, "pair\npair\n", 3, 0)] * 3,
    ]
    assert_rows_equal(
        drop_common_lines(table(rows), min_documents=3), [*expected, (5, "", 1, 0)]
    )


def test_preserves_line_order_in_very_long_text(table):
    lines = [f"line {n}" if n % 2 else "footer" for n in range(200_000)]
    rows = [(1, "\n".join([*lines, f"a{' ' * 500_000}b"])), (2, "footer")]
    assert_rows_equal(
        drop_common_lines(table(rows), min_documents=2), brute_force_line_dedup(rows, 2)
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(
    table, join_plan, capsys
):
    cleaned_df = drop_common_lines(table([]))
    assert (
        cleaned_df.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        and cleaned_df.isEmpty()
    )
    drop_common_lines(table([(1, "a")]), min_documents=1).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
