import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caretally.llm.near_duplicates import join, tiles
from caretally.llm.near_duplicates.signatures import generate_signatures
from caretally.llm.near_duplicates.similarity import Similarity
from caretally.llm.near_duplicates.tiles import Tile, iter_documents


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    )


def generate_near_duplicates(rng):
    """Generate synthetic texts a few edits apart, so many pairs fall just above or below the similarity threshold."""
    vocabulary = [f"w{n}" for n in range(300)]
    texts = []
    for length, num_variants in [
        (2, 4),
        (6, 6),
        (13, 10),
        (24, 20),
        (42, 30),
        (45, 60),
        (75, 40),
        (130, 30),
    ]:
        variants = [rng.choices(vocabulary, k=length)]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + length // 20)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randrange(2)] = rng.choices(
                    vocabulary[:5], k=rng.randrange(2)
                )
            variants.append(words)
        texts += [rng.choice([" ", "\n", "  "]).join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force_across_many_small_tiles(table, join_plan):
    shingle_size, threshold_percent = (3, 90) if join_plan == "broadcast" else (2, 80)
    rows = generate_near_duplicates(random.Random(shingle_size))
    result_df = join.find_near_duplicates(
        table(rows), Similarity(shingle_size, threshold_percent), tile_shingles=600
    )
    assert sorted(result_df.collect()) == brute_force_near_duplicates(
        rows, shingle_size, threshold_percent
    )


def test_link_counts_match_brute_force(table):
    similarity = Similarity(2, 80)
    rows = [*generate_near_duplicates(random.Random(7)), (900, None), (901, "")]
    shingles_by_id = {
        doc_id: similarity.shingles((text or "").encode()) for doc_id, text in rows
    }

    def count_matches(shingles):
        return (
            sum(
                100 * len(shingles & other) >= 80 * len(shingles | other)
                for other in shingles_by_id.values()
            )
            - 1
            if shingles
            else 0
        )

    link_counts = join.count_links(
        table([*rows, rows[0], (None, rows[0][1])]), similarity, tile_shingles=1_000
    ).collect()
    assert len(link_counts) == len(rows) + 2
    assert dict(link_counts) == {
        doc_id: count_matches(shingles) for doc_id, shingles in shingles_by_id.items()
    } | {None: 0}


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 90),
    st.integers(0, 9),
    st.integers(0, 9),
    st.sampled_from([50, 80, 90, 100]),
    st.randoms(),
)
def test_signatures_have_no_false_negatives_for_any_allocation(
    num_shared, num_left_only, num_right_only, threshold_percent, rng
):
    similarity = Similarity(1, threshold_percent)
    words = [str(n) for n in rng.sample(range(10**6), 110)]
    texts = sorted(
        (
            words[: num_shared + num_left_only],
            words[:num_shared] + words[100 : 100 + num_right_only],
        ),
        key=len,
    )
    smaller, larger = similarity.hashed_shingles(pa.array(map(" ".join, texts)))
    for levels in (
        (1, 2)
        if 100 * num_shared
        >= threshold_percent * (num_shared + num_left_only + num_right_only)
        else ()
    ):
        index = np.concatenate(
            [
                group.key
                for group in generate_signatures(smaller, similarity, levels)
                if group.indexed
            ]
        )
        matching_probes = {
            (group.spare, segment, level)
            for group in generate_signatures(larger, similarity, levels)
            for segment in group.segment[np.isin(group.key, index)]
            for level in range(group.level, levels + 1)
            if group.level
        }
        assert len(matching_probes) > min(matching_probes)[0]


@given(
    st.lists(
        st.text("aAbÉ \t\x0b\x1c\0", max_size=12).map(
            lambda text: text.replace("b", "b" * 15)
        ),
        min_size=1,
    )
)
def test_hashing_preserves_shingle_overlap(texts):
    similarity = Similarity(2, 80)
    unhashed = [similarity.shingles(text.encode()) for text in texts]
    hashed = [set(hashes) for hashes in similarity.hashed_shingles(pa.array(texts))]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_tile_returns_spanning_forest_instead_of_all_pairs():
    def make_documents(texts):
        return list(
            iter_documents(
                pa.record_batch({"doc_id": range(len(texts)), "text": texts}),
                Similarity(),
            )
        )

    base = " ".join(f"w{n}" for n in range(100))
    tile = Tile(make_documents([f"{base} x{n}" for n in range(200)]), Similarity())
    assert len(list(tile.inner_links())) == 199
    assert len(list(tile.links_with(make_documents([base, "something else"])))) == 1


def test_handles_edge_case_rows_and_threshold_ties(table):
    def make_text(num_words):
        return " ".join(f"w{n}" for n in range(num_words))

    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, make_text(11)),
        (10, make_text(12)),
        (11, make_text(14)),
        (None, make_text(11)),
        (12, "twice"),
        (12, "twice"),
    ]
    rows += [(13, make_text(60_000)), (14, make_text(59_000)), (15, make_text(50_000))]
    actual = (
        join.find_near_duplicates(table(rows), Similarity(3, 90))
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [
        *(
            (None, 9, None),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
            (8, 1, 8),
        ),
        *((9, 9, 9), (10, 10, 9), (11, 12, 11), (12, 1, 12), (12, 1, 12)),
        *((13, 59_998, 13), (14, 58_998, 13), (15, 49_998, 15)),
    ]


def test_dense_cluster_is_deduplicated_to_one_row_via_its_anchor(table, monkeypatch):
    monkeypatch.setattr(join, "TILE_SHINGLES", 3_000)
    monkeypatch.delattr(join, "_across_components")
    base = " ".join(f"w{n}" for n in range(100))
    docs_df = table(
        [*((n, f"{base} x{n}") for n in range(300)), (400, "another text altogether")]
    )
    assert (
        join.drop_near_duplicates(docs_df, Similarity()).collect()
        == docs_df.where("doc_id IN (0, 400)").collect()
    )


def test_large_near_duplicate_cluster_does_not_skew_shuffle_keys(table, monkeypatch):
    shuffle_inputs, original_roles = [], tiles._roles
    monkeypatch.setattr(
        tiles,
        "_roles",
        lambda *args: shuffle_inputs.append(original_roles(*args))
        or shuffle_inputs[-1],
    )
    base = " ".join(f"w{n}" for n in range(40))
    deduplicated_df = join.drop_near_duplicates(
        table([(n, f"{base} x{n}") for n in range(20_000)]), Similarity()
    )
    assert deduplicated_df.select("doc_id").collect() == [(0,)]
    shuffle_keys = ("doc_id", "tile")
    max_per_document, max_per_tile = (
        shuffle_inputs[0].groupBy(key).count().agg(F.max("count")).first()[0]
        for key in shuffle_keys
    )
    assert max_per_document < 100 and max_per_tile < 3_000


def test_empty_input_returns_no_rows(table):
    assert join.find_near_duplicates(table([]), Similarity()).count() == 0
