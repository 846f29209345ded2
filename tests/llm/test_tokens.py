import json
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.llm import workers
from caretally.llm.tokens.counting import (
    count_prefix_tokens,
    tokens_in_prefix,
    truncated_to,
)
from caretally.llm.tokens.differencing import balance_bins, pack_bins
from caretally.llm.tokens.encoding import encode
from caretally.llm.tokens.packing import pack_documents
from caretally.llm.tokens.prefixes import PrefixCounter
from caretally.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path

BYTES_FILE = resolve_tokenizer_path("byte_bpe_50k.json")
WORDS_FILE = resolve_tokenizer_path("word_bpe_49k.json")
BYTES = Vocabulary(BYTES_FILE)
WORDS = Vocabulary(WORDS_FILE)

FRAGMENTS = [
    *"a aa the ing ll re ' 's <|endoftext|> <| é É ß à 1 23 . , ! = 中 😀 Привет Σ İ international".split(),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\x85",
        "\x1c",
        " ",
        "\u0301",
        "\u0338",
        "\0",
    ),
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
    min_size=1,
    max_size=8,
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    (3, "twice"),
    (3, "twice"),
    (4, "ab" * 30_000 + " word" * 50_000),
]


def encode_with_reference_tokenizer(vocabulary, text):
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(texts)
def test_prefix_counts_match_encoding_each_prefix_separately(batch):
    expected = [
        [
            len(encode_with_reference_tokenizer(BYTES, text[:end]))
            for end in range(len(text) + 1)
        ]
        for text in batch
    ]
    assert PrefixCounter(BYTES).count(pa.array(batch)).to_pylist() == expected


@settings(max_examples=300, deadline=None)
@given(texts, st.sampled_from([BYTES, WORDS]))
def test_chunked_encoding_matches_reference_tokenizer(batch, vocabulary):
    ids, offsets = encode(pa.array(batch), vocabulary)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_with_reference_tokenizer(vocabulary, text) for text in batch
    ]


def test_word_encoding_matches_reference_tokenizer_for_each_letter():
    words = [
        f" a{chr(code_point)}b"
        for code_point in range(0x41, 0x460)
        if chr(code_point).isalpha()
    ]
    for vocabulary in (BYTES, WORDS):
        assert encode(pa.array(words), vocabulary)[
            0
        ].tolist() == encode_with_reference_tokenizer(vocabulary, "".join(words))


def test_unknown_tokenizer_type_supports_encoding_but_not_prefix_counts(tmp_path):
    config = json.loads(Path(BYTES_FILE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    vocabulary = Vocabulary(str(tmp_path / "spaced.json"))
    assert encode(pa.array(["one, two"]), vocabulary)[
        0
    ].tolist() == encode_with_reference_tokenizer(vocabulary, "one, two")
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(vocabulary)


def test_slicing_preserves_all_rows_in_order_and_coalesces_small_batches(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 300)
    rows = ["x" * size for size in (0, 10, 500, 3, 3, 3, 3, 3, 3)]
    batches = (
        pa.record_batch({"text": pa.array(rows[start : start + 2], pa.string())})
        for start in range(0, 12, 2)
    )
    slices = [
        batch["text"].to_pylist() for batch in workers.split_text_batches(batches)
    ]
    assert slices == [rows[:3], rows[3:8], rows[8:]]


def test_counts_tokens_for_edge_case_rows(table):
    token_counts = (
        count_prefix_tokens(table(EDGE_CASE_ROWS), BYTES_FILE)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert token_counts == [
        (doc_id, len(encode_with_reference_tokenizer(BYTES, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]


def test_truncation_and_prefix_lookups_use_stored_counts(table):
    text = "The internationalization of café  menus, we'll see"
    counts = [
        len(encode_with_reference_tokenizer(BYTES, text[:end]))
        for end in range(len(text) + 1)
    ]
    counts_df = count_prefix_tokens(table([(1, text)]), BYTES_FILE)
    budgets = (0, 1, 2, 5, 99)
    actual = counts_df.select(
        *map(truncated_to, budgets), tokens_in_prefix(9), tokens_in_prefix(999)
    ).first()
    longest_prefixes = [
        text[: max(end for end, count in enumerate(counts) if count <= budget)]
        for budget in budgets
    ]
    assert list(actual) == [*longest_prefixes, counts[9], counts[-1]]
    assert (
        longest_prefixes[2] == "The international"
        and max(counts[: len(longest_prefixes[2])]) > 2
    )


def test_differencing_matches_textbook_partition():
    assert sorted(
        load for load, _ in balance_bins(dict(enumerate([8, 7, 6, 5, 4])), 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in balance_bins(dict(enumerate([8, 7, 6, 5, 4])), 3)
    ) == [8, 11, 11]


def test_bin_count_increases_until_no_bin_overflows():
    assert len(pack_bins([6, 6, 6], 10)) == 3


@given(st.lists(st.integers(1, 64), max_size=200))
def test_packs_each_item_exactly_once_within_bin_capacity(lengths):
    bins = pack_bins(lengths, 64)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in bin_items) <= 64 for bin_items in bins)


def test_packing_round_trips_documents_with_little_padding(table):
    rng = random.Random(1)
    rows = [
        (10 + n, " ".join(rng.choices(FRAGMENTS, k=int(rng.expovariate(1 / 40)))))
        for n in range(400)
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 3]
    chunks_by_doc = defaultdict(dict)
    sequence_lengths = defaultdict(int)
    for chunk in pack_documents(table(rows).coalesce(2), WORDS_FILE, 128, 1).collect():
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id]
            and len(chunk.ids) == 4 * chunk.length
        )
        assert chunk.length == min(128, chunk.doc_tokens - chunk.start)
        sequence_lengths[chunk.sequence_id] += chunk.length
        chunks_by_doc[chunk.doc_id][chunk.start] = np.frombuffer(
            chunk.ids, "<u4"
        ).tolist()
    restored = {
        doc_id: [token_id for _, ids in sorted(chunks.items()) for token_id in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert restored == {
        doc_id: [*encode_with_reference_tokenizer(WORDS, text), 1]
        for doc_id, text in rows
    }
    assert (
        max(sequence_lengths.values()) <= 128
        and sum(128 - length for length in sequence_lengths.values()) < 6 * 128
    )


def test_duplicates_are_packed_and_empty_input_returns_no_rows(table):
    assert pack_documents(table([(3, "twice")] * 2), WORDS_FILE, 8, 1).count() == 2
    assert pack_documents(table([]), WORDS_FILE, 8, 1).count() == 0
    assert count_prefix_tokens(table([]), BYTES_FILE).count() == 0
