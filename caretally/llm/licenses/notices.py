"""Determine the licenses a file declares from its passages that match a template."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from caretally.llm.licenses.matching import LicenseMatcher
from caretally.llm.licenses.templates import PROPRIETARY, UNKNOWN
from caretally.operators.frames import with_computed

# A line containing only comment markers separates paragraphs, just like a blank line.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r\f#*/;-]*+\n)++"
# A license's clauses span at most this many paragraphs, and it is named or starts within this many of the file's top.
_CLAUSE_PARAGRAPHS = 5
# At or above this cosine similarity, a passage subsumes the matches inside it.
_CONCLUSIVE_COSINE = 0.8

_NEGATION_PATTERN = (
    r"(?i)(?:\bnot|n't|\bnever|\bno\W++longer)\W++(?:be\W++)?"
    r"(?:(?:licen[cs]ed|released|distributed|published|available|covered|governed)\W++(?:under|by)|under)\b"
)
_LICENSE_FILE_REFERENCE_PATTERN = r"(?i)\b(?:licen[cs]e|copying)(?:\.\w++)?\W++file|\b(?:see|file)\W++(?:licen[cs]e|copying)\b"


def detect_declared_licenses(files: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    """Return the primary ``license``, its ``cosine`` and all ``licenses`` for each ``file`` whose ``text`` declares any."""
    matches = matcher.matches(_split_into_passages(matcher.with_telling_word(files)))
    is_proprietary = col("license") == PROPRIETARY
    is_license_file = col("is_license_file")
    matches = matches.where(~is_proprietary | is_license_file | ~col("defers"))
    matches = matches.withColumn(
        "license",
        when(col("denies") & ~is_proprietary, UNKNOWN).otherwise(col("license")),
    )
    # Later paragraphs of a license file may contain bundled licenses, but may also just mention other licenses.
    matches = matches.withColumn(
        "is_own", ~is_license_file | (col("first") < _CLAUSE_PARAGRAPHS)
    )
    matches = matches.where(col("is_own") | (col("cosine") >= _CONCLUSIVE_COSINE))
    # Favor a long main passage for each license, but penalize passages that include unrelated text.
    passage_score = col("evidence") * col("cosine") ** 4
    per_license = matches.groupBy("file", "license", "is_own").agg(
        F.max("cosine").alias("cosine"),
        F.max(
            struct(passage_score, "evidence", "cosine", "first", "last", "is_line")
        ).alias("main"),
    )
    per_file = per_license.groupBy("file").agg(
        collect_list(struct(*per_license.columns[1:])).alias("found")
    )

    top_level_matches = F.filter(
        "found",
        lambda inner: ~exists("found", lambda outer: _subsumes(outer.main, inner.main)),
    )
    primary_candidates = F.filter(top_level_matches, lambda match: match.is_own)
    best_match = array_min(
        transform(
            primary_candidates, lambda match: precedence(match.license, match.cosine)
        )
    )
    license = coalesce(best_match.license, lit(UNKNOWN))
    license_names = array_union(
        array(license),
        array_except(top_level_matches.license, lit([PROPRIETARY, UNKNOWN])),
    )
    license_columns = {
        "license": license,
        "cosine": best_match.cosine,
        "licenses": sort_array(license_names),
    }
    return per_file.withColumns(license_columns).drop("found")


def precedence(license: Column, cosine: Column, *extra_columns: str) -> Column:
    """Build an ascending sort key that prefers template matches, then grants, then higher cosine, then name order."""
    sort_keys = cosine.isNull(), license == PROPRIETARY, -cosine
    return struct(
        *sort_keys, license.alias("license"), cosine.alias("cosine"), *extra_columns
    )


def _subsumes(outer: Column, inner: Column) -> Column:
    """Check whether ``inner`` is just part of ``outer``, e.g. two of a license's three clauses or one line of a notice."""
    contains = (
        ~outer.is_line
        & (outer["first"] <= inner["first"])
        & (inner["last"] <= outer["last"])
    )
    return (
        contains
        & (outer.cosine >= _CONCLUSIVE_COSINE)
        & (outer.evidence > inner.evidence)
    )


def _split_into_passages(files: DataFrame) -> DataFrame:
    """Split files into lines and paragraphs. License files also yield short paragraph spans and their full text.

    A passage lies within paragraphs ``first`` to ``last``. ``denies`` is true if its first paragraph negates a
    license, and ``defers`` is true if its file references a license file.
    """
    references_license_file = col("text").rlike(_LICENSE_FILE_REFERENCE_PATTERN)
    split_files = with_computed(
        files,
        paragraphs=split("text", _PARAGRAPH_BREAK),
        defers=references_license_file,
    )
    split_files = split_files.select("file", "is_license_file", "paragraphs", "defers")

    def extract_passages(paragraph: Column, start: Column) -> Column:
        def build_passage(
            text: Column, span_length: Column, is_line: bool = False
        ) -> Column:
            return struct(
                text.alias("text"),
                (start + span_length - 1).alias("last"),
                lit(is_line).alias("is_line"),
            )

        def build_span(span_length: Column) -> Column:
            return build_passage(
                array_join(F.slice("paragraphs", start + 1, span_length), "\n"),
                span_length,
            )

        remaining = size("paragraphs") - start
        max_span_length = least(remaining, lit(_CLAUSE_PARAGRAPHS))
        span_lengths = array_union(
            sequence(lit(1), max_span_length),
            array(when(start == 0, remaining).otherwise(1)),
        )
        spans = transform(
            when(col("is_license_file"), span_lengths).otherwise(lit([1])), build_span
        )
        lines = array_except(split(paragraph, "\n"), array(paragraph))
        passages = concat(
            spans,
            transform(lines, lambda line: build_passage(line, lit(1), is_line=True)),
        )
        return struct(
            start.alias("first"),
            paragraph.rlike(_NEGATION_PATTERN).alias("denies"),
            passages.alias("own"),
        )

    by_paragraph = split_files.select(
        "*", inline(transform("paragraphs", extract_passages))
    ).drop("paragraphs")
    return by_paragraph.select("*", inline("own")).drop("own")
