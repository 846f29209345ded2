"""Remove boilerplate lines shared by many documents, using only built-in functions.

Lines are exploded, normalized and hashed, and only the hashes are shuffled to compute document frequency. The
positions to drop are joined back to each document, which is then rebuilt within its own row. Line text is never
shuffled, and a document's text is shuffled only if it changes and there are too many changed documents to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from caretally.llm.joins import left_join, skew_join
from caretally.llm.tables import with_column_evaluated_once, lower_ascii, select_texts
from caretally.runtime import materialize_as_table

_WHITESPACE = " \t\n\v\f\r"
_DOCUMENT_KEY_COLUMNS = ["owner", "text_hash"]
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` with common lines removed, original ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds, and lines are compared by a 128-bit hash after trimming whitespace and lowercasing
    A-Z. A normalized line is common if it has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. Every occurrence is removed; other lines keep their content and order.

    Null or empty text counts as one empty line, and a text with all lines removed becomes empty. Texts are never
    truncated. A document is identified by its id and text: duplicate rows count once but are all returned, while rows
    that differ only in text count separately, even if their id is null. Empty input produces empty output. Other
    columns are ignored.
    """
    texts = select_texts(docs).select("*", *_document_key())
    lines = materialize_as_table(_hash_lines(texts, min_length))
    line_counts = lines.groupBy(*_LINE_HASH_COLUMNS).agg(
        count_distinct(*_DOCUMENT_KEY_COLUMNS).alias("documents"),
        count("*").alias("uses"),
    )
    common_lines = line_counts.where(col("documents") >= min_documents).drop(
        "documents"
    )
    matched_lines = skew_join(
        lines,
        common_lines,
        _LINE_HASH_COLUMNS,
        [*_DOCUMENT_KEY_COLUMNS, "position"],
        "inner",
    )
    dropped_positions = matched_lines.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_set("position").alias("dropped")
    )
    return _reassemble_texts(left_join(texts, dropped_positions, _DOCUMENT_KEY_COLUMNS))


def _document_key() -> list[Column]:
    """Return the document key columns. Null ids fall back to a text hash, to count them separately and avoid skew."""
    id_or_hash = coalesce("doc_id", xxhash64(lit(0), "text"))
    return [id_or_hash.alias("owner"), xxhash64("text").alias("text_hash")]


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, ``position`` and hash of each line that is long enough to be dropped."""
    lines = texts.select(
        *_DOCUMENT_KEY_COLUMNS,
        posexplode(split(lower_ascii(col("text")), "\n")).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(_WHITESPACE))
    hashes = (
        xxhash64(lit(seed), trimmed_line).alias(name)
        for seed, name in enumerate(_LINE_HASH_COLUMNS)
    )
    return lines.where(length(trimmed_line) >= min_length).select(
        *_DOCUMENT_KEY_COLUMNS, "position", *hashes
    )


def _reassemble_texts(texts: DataFrame) -> DataFrame:
    split_texts = with_column_evaluated_once(texts, "lines", split("text", "\n"))
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    rebuilt_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    return split_texts.select(
        "doc_id",
        when(isnull("dropped"), col("text")).otherwise(rebuilt_text).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )
