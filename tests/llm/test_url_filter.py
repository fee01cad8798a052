"""The trie and the join (used for large rule lists) select the same rule as brute force."""

import pytest

from chalkline.llm.queries import url_verdicts
from chalkline.llm.queries_sql import URL_VERDICTS_SQL
from chalkline.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tests.llm.corpora import TextGenerator, rows_equal_unordered, run_duckdb_query

parametrize_match_strategies = pytest.mark.parametrize(
    "trie_bytes", [2**22, -1], ids=["trie", "join"]
)


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    pages_df = pages_df.selectExpr(
        "url", "1 AS host", "2 AS verdict", "3 AS row", "4 AS entry"
    )
    result_df = filter_urls(pages_df, rules, **options)
    return result_df.select("url", "host", "path", "rule", "verdict").collect()


@parametrize_match_strategies
def test_matches_brute_force_on_random_rules(spark, trie_bytes):
    rng = TextGenerator(4)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        path = "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))
        return host, rng.choice(["", path])

    rules = [Rule(rng.choice([ALLOW, BLOCK]), *generate_address()) for _ in range(80)]
    addresses = [generate_address() for _ in range(600)]
    expected = []
    for host, path in addresses:
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        *_, verdict, rule = max(matching_rules, default=("unlisted", None))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))

    urls = [row[0] for row in expected]
    actual = run_url_filter(
        spark, urls, rules, default="unlisted", trie_bytes=trie_bytes
    )
    assert rows_equal_unordered(actual, expected)


@parametrize_match_strategies
def test_handles_edge_case_urls_and_rules(spark, trie_bytes):
    rules = [
        (BLOCK, "Site.test", "/"),
        (ALLOW, "site.test", "/"),
        (BLOCK, "bare.test", None),
    ]
    rules += [(None, "test", "/"), (BLOCK, None, "/"), (BLOCK, "", "")]
    long_path = "/" + "p" * 100_000
    expected = [
        (None, "", "", None, ALLOW),
        ("site.test/a", "", "", None, ALLOW),
        (
            "HTTP://WWW.SITE.test/A?b=://c/#d",
            "www.site.test",
            "/A",
            "site.test/",
            BLOCK,
        ),
        *[("http://site.test?x/y", "site.test", "", None, ALLOW)] * 2,
        ("http://bare.test#/", "bare.test", "", "bare.test", BLOCK),
        ("http://website.test/", "website.test", "/", None, ALLOW),
        ("http://É.site.test:80/a\nb", "É.site.test:80", "/a\nb", None, ALLOW),
        (f"://site.test{long_path}", "site.test", long_path, "site.test/", BLOCK),
    ]
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")

    actual = run_url_filter(
        spark, [row[0] for row in expected], rules_df, trie_bytes=trie_bytes
    )

    assert rows_equal_unordered(actual, expected)


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], [Rule(BLOCK, "test", "")]) == []
    assert run_url_filter(spark, ["x://a/"], [], default=BLOCK) == [
        ("x://a/", "a", "/", None, BLOCK)
    ]


def test_matches_duckdb_on_sample_pages(spark, sample):
    expected = run_duckdb_query(sample, "pages", URL_VERDICTS_SQL)
    assert rows_equal_unordered(url_verdicts(spark, sample).collect(), expected)
