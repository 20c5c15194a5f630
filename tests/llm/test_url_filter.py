import itertools
import random

import pytest

from marketmart.llm.queries import URL_RULES
from marketmart.llm.url_filter import apply_url_rules
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df, collect_sorted


def make_rules_df(spark, rules):
    return make_df(spark, "host string, path string, verdict string", rules)


def make_pages_df(spark, urls):
    return make_df(spark, "page_id long, url string", list(enumerate(urls)))


@pytest.fixture
def rules(spark):
    return make_rules_df(spark, [tuple(rule.values()) for rule in URL_RULES])


def test_urls_match_hand_computed_results(spark, rules):
    long_host = "a." * 20_000 + "net"
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/#b": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://É.org/fr/x://y.net/": ("É.org", "/fr/x://y.net/", "org/fr/", "allow"),
        "http://a.net?q=/": ("a.net", "", None, "allow"),
        f"http://{long_host}/{'b/' * 20_000}": (
            long_host,
            "/" + "b/" * 20_000,
            "net/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        row[2:]
        for row in collect_sorted(apply_url_rules(make_pages_df(spark, cases), rules))
    ] == list(cases.values())


def test_prefix_collisions_do_not_affect_verdicts(spark, as_if_large):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product(["a", "b", "ab"], repeat=count)
    ]
    paths = [
        "/" + "".join(chars)
        for count in range(4)
        for chars in itertools.product("x/y", repeat=count)
    ]
    rules = [
        (rng.choice(hosts), rng.choice(["", *paths]), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    host_path_pairs = list(itertools.product(hosts, paths))

    def match_by_brute_force(host, path):
        matches = [
            (len(h + p), len(h), h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "block")

    pages_df = make_pages_df(
        spark, [f"http://{host}{path}" for host, path in host_path_pairs]
    )
    result = apply_url_rules(
        pages_df, make_rules_df(spark, rules), default="block", prefix_bytes=1
    )
    assert [row[-2:] for row in collect_sorted(result)] == list(
        itertools.starmap(match_by_brute_force, host_path_pairs)
    )
    assert not any(
        node in get_executed_plan(result)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_preserves_duplicate_rows_and_extra_columns(spark, rules):
    pages_df = make_df(spark, "page_id long, url string", [(None, "http://a.net/")] * 2)
    result = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "Verdict"), rules
    )
    assert_conflicting_columns_preserved(result)
    assert (
        collect_sorted(result, "page_id", "host", "verdict")
        == [(None, "a.net", "block")] * 2
    )


def test_handles_empty_pages_and_empty_or_null_rules(spark, rules):
    assert apply_url_rules(make_pages_df(spark, []), rules).count() == 0
    for rule_rows in [], [(None, None, "block")]:
        assert collect_sorted(
            apply_url_rules(
                make_pages_df(spark, [None]), make_rules_df(spark, rule_rows)
            ),
            "verdict",
        ) == [("allow",)]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="1 rules"):
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, [("net", "/", "deny")])
        )
