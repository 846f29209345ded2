"""Test the queries and the pipeline on the sample corpus."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from caretally.llm import queries, sql
from caretally.llm.tables import read_corpus_table
from caretally.runtime import materialize_as_table
from tests.llm import test_near_duplicates, test_personal_data
from tests.llm.test_tokens import BYTES, WORDS, encode_with_reference_tokenizer


def read_column_by_id(corpus_dir, table_name, column):
    arrow_table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def assert_matches_sql(result_df, statement, corpus_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    assert (
        result_df.columns == expected.columns
        and sorted(result_df.collect()) == sorted(expected.fetchall()) != []
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.exact_duplicates,
        queries.ranked_documents,
        queries.common_line_removal,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), getattr(sql, query.__name__.upper()), sample_dir
    )


def test_hard_negatives_match_reference_sql(spark, sample_dir):
    negatives_df = queries.hard_negatives(
        read_corpus_table(spark, sample_dir, "embeddings")
    )
    assert_matches_sql(negatives_df, sql.HARD_NEGATIVES, sample_dir)


def test_token_counts_match_reference_tokenizer(spark, sample_dir, texts):
    counts = {
        doc_id: len(encode_with_reference_tokenizer(BYTES, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in sorted(counts.items())
    ]
    assert (
        sorted(row[:4] for row in queries.token_counts(spark, sample_dir).collect())
        == expected
    )


def test_packed_checksums_match_reference_tokenizer_with_little_padding(
    spark, sample_dir, texts
):
    token_ids = {
        doc_id: np.array([*encode_with_reference_tokenizer(WORDS, text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    segments = queries.packed_sequences(spark, sample_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in segments
    )
    total_tokens = sum(row.length for row in segments)
    assert total_tokens == sum(
        map(len, token_ids.values())
    ) and total_tokens > 0.98 * 2048 * len({row.sequence_id for row in segments})


def test_near_duplicate_groups_match_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    expected = test_near_duplicates.brute_force_near_duplicates(
        read_column_by_id(corpus_dir, "documents", "text").items(), 3, 90
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, corpus_dir).collect()) == expected
    )


def test_personal_data_matches_reference_rules_without_false_positives(
    spark, sample_dir, texts
):
    for row in queries.personal_data(spark, sample_dir).collect():
        spans = test_personal_data.brute_force_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in spans
        )
        counts = (
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_distinguishes_secrets_from_long_words_and_card_numbers(
    spark, sample_dir, texts
):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("AKIA|password=|token = ", text)
    }
    findings = queries.secret_findings(spark, sample_dir).collect()
    assert {row.doc_id for row in findings if row.is_secret} == expected_ids and len(
        findings
    ) > 5 * len(expected_ids)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    labels = read_column_by_id(corpus_dir, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_positives) > 0.95
        and true_positives / (true_positives + false_negatives) > 0.85
    )


def test_each_stage_drops_only_its_target_rows(spark, sample_dir, table):
    def make_text(prefix, num_words=100):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    benchmark_text = read_column_by_id(sample_dir, "benchmark", "text")[0]
    # The toxic sentence is synthetic test data.
    rows = [
        (1, make_text("a")),
        (2, f"{make_text('b')}. You idiot!"),
        (3, make_text("a")),
        (4, make_text("a", 98)),
    ]
    rows += [
        (5, f"{make_text('c')} {benchmark_text}"),
        (6, None),
        (None, make_text("d")),
        *[(7, make_text("e", 60_000))] * 2,
    ]
    rows.append((None, f"{make_text('f')} {benchmark_text}"))
    docs_df, columns, ids_by_stage = table(rows), table(rows).columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_as_table(stage(spark, docs_df, sample_dir))
        ids_by_stage.append(sorted({row.doc_id or 0 for row in docs_df.collect()}))
        assert name == "packing" or docs_df.columns == columns
    assert ids_by_stage == [
        [0, 1, 3, 4, 5, 6, 7],
        [0, 3, 4, 5, 6, 7],
        [0, 3, 5, 6, 7],
        [0, 3, 6, 7],
        [0, 3, 6, 7],
    ]
    assert docs_df.where("doc_id = 7 AND start = 0").count() == 1


def test_pipeline_runs_on_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
