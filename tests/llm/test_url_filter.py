import random
import re

from pyspark.sql.functions import col, count_if

from caretally.llm import queries
from caretally.llm.bloom import BloomFilter
from caretally.llm.url_filter import UrlRule, canonical_url, classify_urls

PAGES_SCHEMA = "page_id long, url string"
RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "org", "/fr/"),
]


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(table):
    long_path = "/" + "a" * 200_000
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://É.planet/a\nb#c/d": ("É.planet", "/a\nb", None, "allow"),
        "https://www.spam.org/de/?utm_source=x": (
            "www.spam.org",
            "/de/",
            None,
            "block",
        ),
        "https://spam.org/fr/": ("spam.org", "/fr/", "org/fr/", "allow"),
        f"http://long.org{long_path}": ("long.org", long_path, None, "block"),
        "spam.org/de": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "http://spam.org/de",
        "http://spam.org/de",
        "http://spam.org/fr",
        f"ftp://long.org{long_path}",
        None,
        "",
    ]
    verdicts_df = classify_urls(
        table(enumerate(cases), PAGES_SCHEMA),
        table(zip(blocklist), "url string"),
        RULES,
    )
    assert [row[1:5] for row in verdicts_df.orderBy("page_id").collect()] == list(
        cases.values()
    )


def test_equivalent_urls_have_same_canonical_form(table):
    urls = [
        "http://a.org/x?b=2&a=1",
        "https://user@WWW.A.org.:443//x/?a=1&utm_medium=m&&b=2#top",
    ]
    canonical_df = table(zip([*urls, "x://a.org./x?a=1&b=2"]), "url string").select(
        canonical_url(col("url"))
    )
    assert canonical_df.distinct().collect() == [("a.org/x?a=1&b=2",)]


def test_saturated_bloom_filter_and_url_skew_do_not_change_verdicts(table, join_plan):
    pages = [(n, f"http://site.com/{n % 600}") for n in range(900)] + [
        (None, "http://site.com/0")
    ] * 300
    blocklist_df = table(
        [(f"http://site.com/{n}",) for n in range(0, 1200, 2)], "url string"
    )
    verdicts = classify_urls(
        table(pages, PAGES_SCHEMA), blocklist_df, [], max_blocks=1
    ).collect()
    assert len(verdicts) == len(pages)
    assert all(
        row.verdict == ("allow" if (row.page_id or 0) % 2 else "block")
        for row in verdicts
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = (
        BloomFilter(spark.range(5_000))
        .probe(spark.range(55_000))
        .where("may_be_listed")
    )
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") < 5_000), count_if(col("id") >= 5_000)
    ).first()
    assert true_positives == 5_000 and false_positives < 250


def test_tied_rules_resolve_to_block_and_empty_inputs_are_supported(table):
    pages_df = table([(1, "http://a.org/")], PAGES_SCHEMA)
    tied_rules = [UrlRule("allow", "org", "/"), UrlRule("block", "org", "/")]
    assert (
        classify_urls(pages_df, pages_df.limit(0), tied_rules).first().verdict
        == "block"
    )
    assert classify_urls(pages_df.limit(0), pages_df, RULES).count() == 0


def test_random_url_verdicts_match_brute_force(table):
    rng = random.Random(0)
    labels = ["example", "Example", "net", "com", "org"]
    hosts = [".".join(rng.choices(labels, k=rng.randint(1, 3))) for _ in range(99)]
    urls = [
        f"http://{rng.choice(hosts)}/{rng.choice(['en', 'de', 'fr'])}/{rng.randrange(4)}"
        for _ in range(3_000)
    ]
    blocklist = {url.lower() for url in urls[::9]}

    def classify_brute_force(url):
        host, path = re.fullmatch("http://([^/]*)(.*)", url.lower()).groups()
        host_rules = (
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in host_rules
            if path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        return (
            host,
            path,
            rule,
            matching_rules.get(rule, "block" if url.lower() in blocklist else "allow"),
        )

    verdicts_df = queries.url_verdicts(
        table(enumerate(urls), PAGES_SCHEMA), table(zip(blocklist), "url string")
    )
    assert [row[1:5] for row in verdicts_df.orderBy("page_id").collect()] == list(
        map(classify_brute_force, urls)
    )
