"""Queries that run each operator with its production settings on a full table in a corpus directory.

The results are audit reports: they contain counts and digests in place of the operators' texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from caretally.llm.decontamination import find_contamination
from caretally.llm.exact_dedup import Deduplicator
from caretally.llm.licenses.scanning import scan_licenses
from caretally.llm.line_dedup import drop_common_lines
from caretally.llm.near_duplicates.join import find_near_duplicates
from caretally.llm.near_duplicates.similarity import Similarity
from caretally.llm.negatives.mining import MiningConfig, mine_hard_negatives
from caretally.llm.pii.examples import generate_synthetic_examples
from caretally.llm.pii.generators import RULE_BASED_KINDS
from caretally.llm.pii.model import fit_span_model
from caretally.llm.pii.redaction import find_personal_data
from caretally.llm.search.index import SearchIndex
from caretally.llm.search.terms import Bm25
from caretally.llm.secret_scans.examples import generate_synthetic_findings
from caretally.llm.secret_scans.features import CODE_WORDS
from caretally.llm.secret_scans.scanning import fit_secret_model, scan_for_secrets
from caretally.llm.tables import read_corpus_table
from caretally.llm.tokens.counting import count_prefix_tokens, longest_prefix_within
from caretally.llm.tokens.packing import pack_documents
from caretally.llm.tokens.vocabulary import resolve_tokenizer_path
from caretally.llm.toxicity.learning import fit_toxicity
from caretally.llm.toxicity.model import ToxicityModel, score_toxicity
from caretally.llm.url_filter import UrlRule, classify_urls

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
ANCHOR_STRIDE = 100
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's byte and token counts, whether it exceeds the limit, and how many code points fit."""
    counts_df = count_prefix_tokens(
        read_corpus_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts_df.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many of each document's words fall in 10-grams shared with the benchmark, and which items match."""
    docs, benchmark = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks_df = training_pieces(read_corpus_table(spark, corpus_dir, "documents"))
    return chunks_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and their checksum."""
    chunks_df = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    dedup_df = Deduplicator(spark, f"{corpus_dir}/documents.parquet").verdicts()
    return dedup_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking documents that share 90% of their three-word shingles."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return find_near_duplicates(docs, Similarity(shingle_words=3, min_percent=90))


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each candidate secret with the forest's prediction and a hashed value, using ``source`` as the path."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", col("source").alias("path"), "text"
    )
    findings = scan_for_secrets(
        docs,
        fit_secret_model(generate_synthetic_findings(spark, CODE_WORDS), CODE_WORDS),
    )
    digest = sha2("value", 256).alias("value_sha256")
    return findings.select(
        "doc_id", "path", "start", "end", digest, "probability", "is_secret"
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the rule-based ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    pii_df = find_personal_data(
        read_corpus_table(spark, corpus_dir, "documents"),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    return pii_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether it is in the 20% held out from training."""
    scored_df = score_toxicity(
        read_corpus_table(spark, corpus_dir, "documents"),
        toxicity_model(spark, corpus_dir),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, holding out 20% for evaluation."""
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.where(~_is_held_out()))


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked, applying the host rules and then the URL blocklist."""
    return classify_urls(pages, blocklist, URL_RULES)


def file_licenses(files: DataFrame) -> DataFrame:
    """Report each file's own or inherited licence, with all detected licences as a comma-separated string."""
    return scan_licenses(files).withColumn("licenses", array_join("licenses", ","))


def ranked_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = SearchIndex.build(
        read_corpus_table(spark, corpus_dir, "documents"),
        Bm25(k1_tenths=8, b_percent=90),
    )
    return index.search(read_corpus_table(spark, corpus_dir, "benchmark"), count=10)


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For every 100th id, find the five nearest positives in all rows, and five negatives scoring just below each."""
    anchors = embeddings.where(col("vec_id") % ANCHOR_STRIDE == 0)
    return mine_hard_negatives(
        anchors,
        embeddings,
        MiningConfig(positives=5, negatives=5, min_percent=80, max_percent=100),
    )


def common_line_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines found in at least 10 documents, and report per-document counts and a digest of the remaining text."""
    cleaned_df = drop_common_lines(
        read_corpus_table(spark, corpus_dir, "documents"),
        min_documents=10,
        min_length=1,
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
