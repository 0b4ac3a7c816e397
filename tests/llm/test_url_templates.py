from __future__ import annotations

import re

from mailsift.llm.url_templates import SITE_RULES, SiteRule, judge_urls

PAGES = "page_id long, url string, known string, host string"

# Made-up addresses: the parts they must be cut into, and the rule that decides.
CUT = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/"),
    "http://example.net/de/": ("example.net", "/de/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?/en/": ("example.net", "", None),
    "x://notexample.com/de/1": ("notexample.com", "/de/1", None),
    "http://b.example.com/de/1": ("b.example.com", "/de/1", "example.com/de/"),
    "http://b.example.com/DE/1": ("b.example.com", "/DE/1", None),
    "http://é.org/fr/#/": ("é.org", "/fr/", "org/fr/"),
    "://": ("", "", None),
    "http://a.org/fr/x://c.net/": ("a.org", "/fr/x://c.net/", "org/fr/"),
}


def test_rules_decide_by_the_longest_that_fits(spark):
    rows = [(i, url, None, "clash") for i, url in enumerate(CUT)] + [(3, list(CUT)[3], None, "clash")]
    found = judge_urls(spark.createDataFrame(rows, PAGES).drop("known")).collect()
    verdicts = {str(rule): rule.verdict for rule in SITE_RULES}
    assert len(found) == len(rows)
    for row in found:
        host, path, rule = CUT[list(CUT)[row["page_id"]]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdicts.get(rule, "allow")


def _pages(host: str, folder: str, n: int, known: str | None, every: int = 2, page: str = "{}") -> list[tuple]:
    """``n`` made-up pages in a folder, of which each ``every``-th has a known verdict."""
    return [(0, f"http://{host}/{folder}/{page.format(7 * i)}", known if i % every == 0 else None, "") for i in range(n)]


def _branches(spark, rows: list[tuple], rules: tuple[SiteRule, ...] = ()) -> dict:
    judged = judge_urls(spark.createDataFrame(rows, PAGES), rules)
    return {(r["host"], r["branch"], re.split("/", r["path"])[1]): r["verdict"] for r in judged.collect()}


def test_unknown_pages_get_the_verdict_of_their_template(spark):
    rows = _pages("shop.example", "offers", 80, "block") + _pages("shop.example", "help", 80, "allow") + _pages("shop.example", "about", 40, None)
    assert _branches(spark, rows) == {
        ("shop.example", "/offers/#", "offers"): "block",
        ("shop.example", "/help/#", "help"): "allow",
        ("shop.example", "/about/#", "about"): "allow",
    }


def test_similar_branches_are_judged_together(spark):
    # Seven known pages of a branch don't suffice for a verdict, but those of three like it do.
    rows = [page for folder in ("win", "bet", "cash") for page in _pages("luck.example", folder, 14, "block")]
    assert set(_branches(spark, rows).items()) == {(("luck.example", "/*/#", folder), "block") for folder in ("win", "bet", "cash")}
    assert set(_branches(spark, rows[:14]).values()) == {"allow"}


def test_variable_segments_become_wildcards(spark):
    rows = [(0, f"http://blog.example/user{i}/post", "block", "") for i in range(200)] + [(0, "http://blog.example/newuser/post", None, "")]
    assert set(_branches(spark, rows).values()) == {"block"}
    assert {branch for _, branch, _ in _branches(spark, rows)} == {"/*/post"}


def test_an_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], PAGES)).isEmpty()
