"""Test the treap, its top-k search and the search index against brute-force references."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from caretally.llm.joins import BROADCAST_BYTES, ROWS_PER_SALT
from caretally.llm.search import treap
from caretally.llm.search.descent import TreapSearch, TopKResults
from caretally.llm.search.index import SearchIndex
from caretally.llm.search.terms import Bm25
from tests.llm.test_line_dedup import ASCII_LOWERCASE_MAP
from tests.support.comparing import assert_rows_equal

ITEMS_SCHEMA = "item_id string, text string"


def brute_force_bm25(docs, items, count=10, k1=8, b=90):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )

    doc_term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text))

    def score_document(query_terms, counts):
        length_norm = 100 - b + b * counts.total() * num_docs // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score_document(query_terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
        )[:count]
        yield from (
            (item_id, rank, doc_id, -negated_score)
            for rank, (negated_score, doc_id) in enumerate(top_k, 1)
            if negated_score
        )


def search_dense_grid(grid, weights, top_k, first_id=0):
    """Search a dense term-document matrix and update ``top_k``. Zero means no posting; ``weights`` has one row per query."""
    rows, columns = np.nonzero(grid)
    tree = treap.Treap.unpack(
        treap.build(rows, columns, grid[rows, columns], grid.shape[1]), *grid.shape
    )
    query_ids, term_ids = np.nonzero(weights)
    doc_ids = first_id + np.arange(grid.shape[1])
    impacts = np.arange(grid.max() + 1)
    TreapSearch(
        tree,
        doc_ids,
        impacts,
        query_ids,
        term_ids.astype(np.int32),
        weights[query_ids, term_ids],
    ).improve(top_k)


@pytest.mark.parametrize("shape", [(1, 1), (9, 1), (1, 9), (4, 4), (70, 33), (20, 300)])
@pytest.mark.parametrize("density", [0.02, 0.3, 1.0])
def test_top_k_across_two_shards_matches_matrix_product(shape, density):
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 4, (12, shape[0])) * (rng.random((12, shape[0])) < 0.4)
    grids = rng.integers(1, 4, (2, *shape)) * (rng.random((2, *shape)) < density)
    grids[:, np.arange(shape[0]), rng.integers(shape[1], size=shape[0])] = 2
    top_k = TopKResults(12, 5)
    search_dense_grid(grids[1], weights, top_k, first_id=shape[1])
    search_dense_grid(grids[0], weights, top_k)
    for scores, actual_scores, actual_ids in zip(
        weights @ np.hstack(grids), top_k.scores, top_k.doc_ids
    ):
        expected_ids = [
            column
            for column in np.argsort(-scores, kind="stable")[:5]
            if scores[column]
        ]
        assert list(actual_ids[actual_scores > 0]) == expected_ids and list(
            actual_scores[: len(expected_ids)]
        ) == list(scores[expected_ids])


def test_search_expands_few_nodes_when_one_document_dominates(monkeypatch):
    expanded_counts = []
    original_children = treap.Treap.children
    monkeypatch.setattr(
        treap.Treap,
        "children",
        lambda *args: expanded_counts.append(len(args[1])) or original_children(*args),
    )
    grid = np.ones((4, 4096), int)
    top_k = TopKResults(1, 1)
    grid[:, 3000] = 9
    search_dense_grid(grid, np.ones((1, 4), int), top_k)
    assert (top_k.doc_ids.item(), top_k.scores.item()) == (3000, 36) and sum(
        expanded_counts
    ) < grid.size / 10


def generate_random_texts(rng, count, max_words):
    vocabulary = [f"w{n}" for n in range(150)] + [
        "É",
        "é",
        "Word",
        "wORD",
        "😀",
        "a\N{NO-BREAK SPACE}b",
    ]
    weights = [1 / (rank % 150 + 1) for rank in range(len(vocabulary))]
    samples = (
        rng.choices(vocabulary, weights, k=rng.randint(0, max_words))
        for _ in range(count)
    )
    return [
        None,
        "",
        "?!",
        *(rng.choice([" ", "_", "\n", "\x00", "-@"]).join(words) for words in samples),
    ]


@pytest.mark.parametrize(
    "block_bytes", [None, 3_000], ids=["one block", "many blocks and salted joins"]
)
def test_edge_case_rows_and_ties_match_brute_force(table, configure, block_bytes):
    if block_bytes:
        configure({BROADCAST_BYTES: str(block_bytes), ROWS_PER_SALT: "2"})
    rng = random.Random(1)
    texts = generate_random_texts(rng, 200, 60)
    docs = [
        (doc_id, rng.choice(texts))
        for doc_id in rng.sample(range(-(2**61), 2**61), 400)
    ]
    docs += [(None, "w1 w2"), *docs[:40], *((doc_id, "w0 w1") for doc_id in range(150))]
    items = [
        (rng.choice([None, "shared", *[str(n)] * 8]), text)
        for n, text in enumerate(generate_random_texts(rng, 20, 20))
    ]
    result_df = SearchIndex.build(table(docs).repartition(3)).search(
        table(items + items[:5], ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df, brute_force_bm25(docs, items))


def test_persisted_index_of_very_long_texts_can_be_reopened_and_searched(
    spark, table, tmp_path
):
    long_text = " ".join(f"t{n % 50_000}" for n in range(700_000))
    docs = [
        (3, f"{long_text} last"),
        (1, "last t7"),
        (2, long_text),
        (4, "x" * 100_000),
    ]
    items = [
        ("end", "LAST"),
        ("long", long_text[:30_000]),
        ("one", "x" * 100_000),
        ("none", "unknown"),
    ]
    SearchIndex.build(
        table(docs).coalesce(1),
        Bm25(k1_tenths=12, b_percent=75),
        str(tmp_path / "index [1]"),
    )
    index = SearchIndex.open(spark, str(tmp_path / "index [1]"))
    assert index.shards.count() > 1
    assert_rows_equal(
        index.search(table(items, ITEMS_SCHEMA), count=2),
        brute_force_bm25(docs, items, count=2, k1=12, b=75),
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [("a", "x")]), ([(1, None)], [("a", "x")]), ([(1, "x")], [])],
)
def test_search_returns_no_rows_without_documents_terms_or_items(table, docs, items):
    result_df = SearchIndex.build(table(docs)).search(table(items, ITEMS_SCHEMA))
    assert result_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.isEmpty()
