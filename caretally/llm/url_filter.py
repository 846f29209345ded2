"""Judging URLs by host and path rules and by a list of any size, with built-in functions only.

The canonical URLs of the list are summarised in a blocked Bloom filter, which has a fixed largest size and is
broadcast. Only the URLs that pass it are shuffled, to a hash join with the list that removes the false positives.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from caretally.llm.bloom import MAX_BLOCKS, BloomFilter
from caretally.llm.joins import skew_join
from caretally.llm.tables import with_column_evaluated_once
from caretally.runtime import materialize_as_table

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only say where a visitor came from.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z_]*|fbclid|gclid|msclkid|ref)(=|\z)"


class UrlRule(NamedTuple):
    """A verdict on the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: Sequence[UrlRule],
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Give each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    Both tables have a ``url`` column. The longest rule that fits decides, and of equally long ones a blocking one.
    Without a rule, a page is blocked exactly if its canonical URL is that of a listed one.

    A URL that is null or has no ``://`` has an empty host and path and no canonical form, and is allowed; in the
    list it is ignored. URLs of any length are judged whole. Every page gives one row, also if it is repeated or its
    id is null, and however often it is listed. Either table may be empty. Other columns are ignored.
    """
    canonical = canonical_url(col("url"))
    listed = with_column_evaluated_once(
        listed.select("url"), "canonical_url", canonical
    ).select("canonical_url")
    listed = materialize_as_table(listed.dropna().distinct())
    pages = pages.select(
        "page_id",
        "url",
        _extract_host(col("url")).alias("host"),
        _part(col("url"), 2).alias("path"),
    )
    probed = BloomFilter(listed, max_blocks).probe(
        with_column_evaluated_once(pages, "canonical_url", canonical)
    )

    possible = probed.where("may_be_listed")
    distinct = possible.groupBy("canonical_url").agg(count("*").alias("uses"))
    confirmed = distinct.join(listed.hint("shuffle_hash"), "canonical_url", "left_semi")
    checked = skew_join(possible, confirmed, ["canonical_url"], ["page_id"], "left")
    judged = checked.unionByName(
        probed.where(~col("may_be_listed")), allowMissingColumns=True
    )

    rule = _match_rule(rules)
    is_listed = isnotnull("uses")
    verdict = coalesce(rule.verdict, when(is_listed, "block"), lit("allow"))
    decision = (rule["name"].alias("rule"), verdict.alias("verdict"))
    return judged.select(
        "page_id", "host", "path", *decision, "canonical_url", is_listed.alias("listed")
    )


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page, or null without ``://``.

    It has no scheme, user, ``www.``, default port, fragment, tracking parameters, or doubled or final slashes. The
    host is lower-cased and the parameters are sorted.
    """
    host = regexp_replace(
        _extract_host(url), r"(?s)^(.*@)?www\.|^.*@|\.?:(80|443)\z|\.\z", ""
    )
    path = regexp_replace(_part(url, 2), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(url.contains("://"), concat_ws("?", concat(host, path), query))


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _extract_host(url: Column) -> Column:
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), col("host"))
    fitting = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    )
    return coalesce(*fitting, lit(None).cast("struct<name: string, verdict: string>"))
