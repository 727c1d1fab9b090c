"""The join on hashed keys matches a brute-force comparison of every URL with every rule."""

import hashlib
from itertools import count, product

from cardloom.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.brute_force import evaluate_url_rules
from tests.llm.support import pages
from tests.support import values

RULES = [
    ("allow", "test", "/"),
    ("block", "a.test", "/en/"),
    ("allow", "www.a.test", "/en/"),
    ("block", "test", "/en"),
    ("allow", "a.test", "/"),
    ("block", "b.a.test", ""),
    ("allow", "b.a.test", ""),
    ("block", "é.test", "/ü"),
]


def run_url_filter(spark, urls, rules):
    pages_df = pages(spark, list(enumerate(urls)))
    result_df = apply_url_rules(pages_df, spark.createDataFrame(rules, RULE_SCHEMA))
    return [
        row[1:]
        for row in values(result_df, "page_id", "host", "path", "rule", "verdict")
    ]


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "test",
        "A.Test",
        "www.a.test",
        "xa.test",
        "c.b.a.test",
        ".test",
        "a.test:80",
    ]
    hosts += ["É.test", "é.test", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/x",
        "/EN/",
        "/end?/en/",
        "?q=/en/",
        "#/en/",
        "/ü\n",
        "/x://y/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, "", "a.test/en/", "://a.test/en/"]
    urls += [f"http://{'w.' * 9000}a.test/en/{'x/' * 9000}"]
    assert run_url_filter(spark, urls * 2, RULES) == [
        evaluate_url_rules(url, RULES) for url in urls * 2
    ]


def test_full_digest_resolves_truncated_hash_collision(spark):
    host_by_hash = {}
    for host in (f"h{number}.test" for number in count()):
        other_host = host_by_hash.setdefault(
            hashlib.sha256(f"{host}#/".encode()).digest()[:4], host
        )
        if other_host != host:
            break
    actual = run_url_filter(
        spark,
        [f"http://{host}/", f"http://{other_host}/"],
        [("block", other_host, "/")],
    )
    assert [verdict for *_, verdict in actual] == ["allow", "block"]


def test_handles_incomplete_or_missing_rules(spark):
    rules = [
        ("block", "A.test", None),
        ("allow", None, "/long/path"),
        (None, "a.test", "/x"),
    ]
    assert run_url_filter(spark, ["http://a.test/x"], rules) == [
        ("a.test", "/x", "a.test", "block")
    ]
    assert run_url_filter(spark, ["http://a.test/x"], []) == [
        ("a.test", "/x", None, "allow")
    ]
    assert run_url_filter(spark, [], RULES) == []


def test_preserves_duplicate_rows_with_null_ids(spark):
    pages_df = pages(spark, [(None, "http://a.test/en/")] * 2)
    result_df = apply_url_rules(pages_df, spark.createDataFrame(RULES, RULE_SCHEMA))
    assert values(result_df, "verdict") == ["block"] * 2
