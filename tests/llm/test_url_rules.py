"""Tests for URL allow and block rules. All URLs here are synthetic test data."""

import random

from halfstar.llm import jobs, jobs_sql
from halfstar.llm.url_rules import apply_url_rules
from tests.llm.support import PYTHON_PLAN_NODES, assert_matches_corpus_sql
from tests.support import assert_same_rows, executed_plans

RULES_SCHEMA = "host string, path string, verdict string"


def test_edge_case_urls_get_expected_verdicts(spark, table):
    expected = [
        (
            "https://WWW.Example.com/en/a?x=/y#z",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        *[
            (
                "http://awww.example.com/en/",
                "awww.example.com",
                "/en/",
                "example.com/en/",
                "block",
            )
        ]
        * 2,
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        (
            "://net/es/\U0010ffff\n://b",
            "net",
            "/es/\U0010ffff\n://b",
            "net/es/",
            "block",
        ),
        (
            "x://É.NET/fr/" + "a" * 100_000,
            "É.net",
            "/fr/" + "a" * 100_000,
            "net/fr/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = table(
        [(row[0], 1, "mine") for row in expected], "url string, verdict int, key string"
    )
    result = apply_url_rules(pages, spark.sql(jobs.DEFAULT_URL_RULES)).filter(
        "key = 'mine'"
    )
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_matches_brute_force_with_nested_rules_and_skewed_host(table):
    rng = random.Random(0)

    def generate_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 5)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, 6)))

    rules = [
        (*generate_url_parts(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [
        ("a.b.a", generate_url_parts()[1]) if i % 3 == 0 else generate_url_parts()
        for i in range(3000)
    ]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (host, path, best and best[0] + best[1], best[2] if best else "unruled")
        )

    invalid_rules = [(None, "/", "block"), ("a", "/", None), ("a", "/a?a", "block")]
    pages = table(
        [(f"http://{host}{path}",) for host, path in url_parts], "url string"
    ).repartition(3)
    assert_same_rows(
        apply_url_rules(
            pages, table([*rules, *invalid_rules], RULES_SCHEMA), default="unruled"
        ).drop("url"),
        expected,
    )


def test_empty_tables(table):
    assert (
        apply_url_rules(table([], "url string"), table([], RULES_SCHEMA)).collect()
        == []
    )


def test_job_matches_sql_and_uses_no_python_udfs(spark, data_root):
    with executed_plans(spark) as plans:
        result = jobs.url_verdicts(spark, str(data_root / "sf0.01"))
        assert_matches_corpus_sql(result, jobs_sql.URL_VERDICTS, data_root / "sf0.01")
    assert plans and not [
        node for node in PYTHON_PLAN_NODES for plan in plans if node in plan
    ]
