"""Match passages to license templates by sparse TF-IDF cosine similarity, using only built-in functions.

Terms are word unigrams and bigrams. Inverse document frequency is computed over the templates, so it emphasizes
terms that distinguish licenses, and a passage's result does not depend on the rest of the corpus.
"""

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
)

from caretally.llm.joins import skew_join
from caretally.llm.licenses.templates import UNKNOWN
from caretally.llm.spans import bind
from caretally.llm.tables import with_column_evaluated_once
from caretally.runtime import materialize_as_table, task_count

MAX_TEMPLATE_CHARS = 4 << 20
# Low enough that names and dates barely penalize a match, but high enough to dilute chance matches in ordinary prose.
_UNKNOWN_TERM_IDF = 2.0
_DECIMALS = 6
# Fraction of files sampled to estimate the frequency of template words. All files are still searched.
_RARITY_SAMPLE_FRACTION = 0.01
# Captures a number without a trailing ".0", so that versions 2 and 2.0 compare equal.
_NUMBER_PATTERN = r"([0-9]++(?:\.[0-9]++)??)(?:\.0)?(?!\.?[0-9])"


class LicenseMatcher:
    """An inverted index of templates, with two prefilters that keep every passage that can reach ``min_cosine``.

    Cosine similarity is bounded by the norm of either unit vector restricted to the shared terms, so enough of a
    passage's norm must come from the template vocabulary. The passage must also contain a *keyword*: each term is
    keyed by its rarest word, and a template's most common words are pruned as long as their terms together cannot
    reach the threshold. This holds for any word ordering, so frequencies in ``corpus`` affect only performance.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_cosine: float,
        corpus: DataFrame,
    ):
        self._wordings = _wordings(corpus.sparkSession, templates)
        self._index = _build_template_index(self._wordings)
        self._min_cosine = min_cosine
        self._min_share = (min_cosine - 10**-_DECIMALS) ** 2
        prefilter_terms = _collect_prefilter_terms(self._index, corpus, self._min_share)
        self._words = {row.word for row in prefilter_terms if row.is_needed}
        self._known = {row.term for row in prefilter_terms}
        self._highest_idf = max(row.idf for row in prefilter_terms)

    def with_telling_word(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``text`` contains a keyword. Other rows cannot contain a matching passage."""
        tokenized = df.withColumn("words", _words(col("text")))
        return tokenized.where(
            f"exists(words, word -> word IN ({_to_sql_list(self._words)}))"
        ).drop("words")

    def matches(self, passages: DataFrame) -> DataFrame:
        """Return matching passages, replacing ``text`` with ``license``, ``cosine`` and ``evidence``.

        The most similar template determines the license family. The license is the family's best match whose version
        agrees with the passage, or ``unknown`` if there is none. ``evidence`` grows with the amount of matched text.
        """
        passages = materialize_as_table(
            self._gated(passages).withColumn("digest", unhex(sha2("text", 256)))
        )
        scored = self._scored(
            materialize_as_table(
                passages.groupBy("digest", "text").agg(count("*").alias("uses"))
            )
        )
        occurrences = passages.drop("text")
        return skew_join(
            occurrences, scored, ["digest"], occurrences.columns, "inner"
        ).drop("digest", "uses")

    def _gated(self, passages: DataFrame) -> DataFrame:
        tokenized = with_column_evaluated_once(
            self.with_telling_word(passages), "terms", _extract_terms(col("text"))
        )

        def may_match(known_count: Column) -> Column:
            # (1 + ln n) squared is at most 4n / e.
            max_known_sq_norm = known_count * (4 / math.e * self._highest_idf**2)
            min_unknown_sq_norm = (
                size(array_distinct("terms")) - known_count
            ) * _UNKNOWN_TERM_IDF**2
            return max_known_sq_norm >= self._min_share * (
                max_known_sq_norm + min_unknown_sq_norm
            )

        known_term_count = expr(
            f"size(filter(terms, term -> term IN ({_to_sql_list(self._known)})))"
        )
        return tokenized.where(bind(known_term_count, may_match)).drop("terms")

    def _scored(self, passages: DataFrame) -> DataFrame:
        """Score passages. All aggregations are per passage, so terms and postings are never shuffled."""
        texts = passages.repartition(task_count(passages.sparkSession), "digest")
        term_groups = texts.select(
            "digest", explode(_extract_terms(col("text"))).alias("term")
        ).groupBy("digest", "term")
        tf_idf = (1 + log("count")) * coalesce("idf", lit(_UNKNOWN_TERM_IDF))
        terms = (
            term_groups.count()
            .join(broadcast(self._index), "term", "left")
            .withColumn("own", tf_idf)
        )
        norms = terms.groupBy("digest").agg(
            sqrt(F.sum(col("own") ** 2)).alias("length")
        )
        postings = terms.select("digest", "own", inline("postings"))
        dot_products = postings.groupBy("digest", "wording").agg(
            F.sum(col("own") * col("weight")).alias("dot")
        )

        cosine = F.round(col("dot") / col("length"), _DECIMALS)
        above_threshold = dot_products.join(norms.hint("shuffle_hash"), "digest").where(
            cosine >= self._min_cosine
        )
        numbers = texts.select(
            "digest",
            "uses",
            regexp_extract_all("text", lit(_NUMBER_PATTERN), 1).alias("numbers"),
        )
        candidates = above_threshold.join(numbers.hint("shuffle_hash"), "digest").join(
            broadcast(self._wordings), "wording"
        )
        version_matches = isnull("version") | array_contains("numbers", col("version"))
        evidence = F.round("dot", _DECIMALS).alias("evidence")
        match = struct(
            -cosine,
            "license",
            "family",
            version_matches.alias("agrees"),
            cosine.alias("cosine"),
            evidence,
        )
        ranked = candidates.groupBy("digest", "uses").agg(
            sort_array(collect_list(match)).alias("ranked")
        )

        top_match = col("ranked")[0]
        compatible_match = get(
            F.filter("ranked", lambda x: x.agrees & (x.family == top_match.family)), 0
        )
        best_matches = ranked.withColumn(
            "best",
            coalesce(compatible_match, top_match.withField("license", lit(UNKNOWN))),
        )
        return best_matches.select(
            "digest", "uses", "best.license", "best.cosine", "best.evidence"
        )


def _collect_prefilter_terms(
    index: DataFrame, corpus: DataFrame, min_share: float
) -> list[Row]:
    """Collect each ``term``, its ``idf``, its rarest ``word``, and whether any template needs that keyword (``is_needed``)."""
    sampled_words = corpus.sample(_RARITY_SAMPLE_FRACTION, seed=0).select(
        explode(_words(col("text"))).alias("word")
    )
    word_counts = (
        sampled_words.join(broadcast(index.select(col("term").alias("word"))), "word")
        .groupBy("word")
        .count()
    )
    words = index.select("term", "idf", inline("postings")).withColumn(
        "word", explode(split("term", " "))
    )
    rarest = F.max(struct(-coalesce("count", lit(0)), length("word"), "word")).alias(
        "rarest"
    )
    keyed_terms = (
        words.join(broadcast(word_counts), "word", "left")
        .groupBy("wording", "term", "idf", "weight")
        .agg(rarest)
    )
    keyed_terms = keyed_terms.withColumn(
        "share",
        F.sum(col("weight") ** 2).over(Window.partitionBy("wording").orderBy("rarest")),
    )
    return (
        keyed_terms.groupBy("term", "idf", "rarest.word")
        .agg((F.max("share") >= min_share).alias("is_needed"))
        .collect()
    )


def _to_sql_list(terms: Iterable[str]) -> str:
    """Format terms as a list of SQL string literals. Assumes terms are non-empty and contain no quotes."""
    return ", ".join(f"'{term}'" for term in ["", *sorted(terms)])


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}0-9]++(?:\.[0-9]++)?"), 0)


def _extract_terms(text: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return bind(_words(text), append_bigrams)


def _wordings(spark: SparkSession, templates: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return each template with its id (``wording``), ``license``, ``family`` and, if its text states it, ``version``."""
    rows = []
    for name, texts in templates.items():
        family, version = re.fullmatch(
            rf"(?s)(.*?)(?:-{_NUMBER_PATTERN}(?:-only|-or-later)?)?", name
        ).groups()
        for text in (*texts, f"SPDX-License-Identifier: {name}"):
            stated_version = (
                version if version in re.findall(_NUMBER_PATTERN, text) else None
            )
            rows.append(
                {
                    "wording": len(rows),
                    "license": name,
                    "family": family,
                    "version": stated_version,
                    "text": text,
                }
            )
    if not 0 < sum(len(row["text"]) for row in rows) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates are broadcast, and must hold 1 to {MAX_TEMPLATE_CHARS} characters."
        )
    schema = "array<struct<wording: int, license: string, family: string, version: string, text: string>>"
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )


def _build_template_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index of each ``term``, its ``idf`` and its ``postings`` in the L2-normalized template vectors."""
    terms = templates.coalesce(1).select(
        "wording", explode(_extract_terms(col("text"))).alias("term")
    )
    weighted = (
        terms.groupBy("wording", "term")
        .count()
        .withColumn(
            "idf",
            1 + log(templates.count() / count("*").over(Window.partitionBy("term"))),
        )
        .withColumn("raw", (1 + log("count")) * col("idf"))
        .withColumn(
            "weight",
            col("raw")
            / sqrt(F.sum(col("raw") ** 2).over(Window.partitionBy("wording"))),
        )
    )
    postings = collect_list(struct("wording", "weight")).alias("postings")
    return materialize_as_table(weighted.groupBy("term", "idf").agg(postings))
