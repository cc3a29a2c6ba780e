"""URL filtering tests. All URLs are synthetic test data."""

import random
import re

import pytest

from curbline.llm import jobs, jobs_sql
from curbline.llm.urls import RULE_COLUMNS, apply_url_rules
from curbline.sources.local import inline_table
from tests.llm.support import with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
)


def judged(spark, urls, rules, **options):
    pages_df = inline_table(spark, enumerate(urls), "page_id bigint, url string")
    pages_df = with_conflicting_columns(
        pages_df, "host", "rule", "verdict", "row", "digest"
    )
    verdicts_df = apply_url_rules(
        pages_df, inline_table(spark, rules, RULE_COLUMNS), **options
    )
    rows = collect_sorted_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict")
    )
    return [row[1:] for row in rows]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample_dir), sample_dir, jobs_sql.URL_VERDICTS
    )


def test_handles_host_and_path_edge_cases(spark):
    long_host = "a." * 5000 + "com"
    long_path = "/de/" + "x" * 100_000
    cases = {
        "x://A.Example.ORG/en/17?/es/": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org#/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/a://b\n": ("com", "/de/a://b\n", "com/de/", "block"),
        "http://É.com/de": ("É.com", "/de", None, "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "allow")),
    }
    assert judged(spark, cases, jobs.URL_RULES) == list(cases.values())


@pytest.mark.parametrize(
    ("prefix_bytes", "session"), [(1, {}), (4, LARGE_DATA_SETTINGS)]
)
def test_prefix_collisions_and_skewed_hosts_do_not_affect_verdicts(
    spark, prefix_bytes, session
):
    rng = random.Random(1)

    def generate_location(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_parts)))

    def brute_force_match(host, path):
        matches = [
            (len(h + p), len(h), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if re.search(rf"(^|\.){re.escape(h)}$", host) and path.startswith(p)
        ]
        return (host, path, *max(matches, default=(None, "block"))[-2:])

    rules = [
        (*generate_location(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    locations = (
        [generate_location(5) for _ in range(400)]
        + [generate_location(5)] * 200
        + [("d", "/")]
    )
    urls = [f"http://{host}{path}" for host, path in locations]
    with settings(spark, session):
        actual = judged(spark, urls, rules, default="block", prefix_bytes=prefix_bytes)
    assert actual == [brute_force_match(*location) for location in locations]


def test_handles_null_rule_fields_duplicate_rows_and_empty_input(spark):
    rules = [("ORG", None, "block"), (None, "/", "allow"), ("a.org", "/", None)]
    pages_df = inline_table(
        spark, [(None, "x://a.org/")] * 2, "page_id bigint, url string"
    )
    verdicts_df = apply_url_rules(pages_df, inline_table(spark, rules, RULE_COLUMNS))
    assert (
        collect_sorted_rows(verdicts_df.drop("url"))
        == [(None, "a.org", "/", "org", "block")] * 2
    )
    assert judged(spark, ["x://a.org/"], []) == [("a.org", "/", None, "allow")]
    assert judged(spark, [], rules) == []
