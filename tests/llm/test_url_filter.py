import time

import numpy as np
import pytest

from groupsort.llm.queries import SITE_RULES
from groupsort.llm.url_filter import judge_urls, rule_table

SCHEMA = "page_id long, url string, html string, host int, verdict int"


def judged(spark, rows, rules=SITE_RULES, **settings):
    pages = spark.createDataFrame([(i, u, h, 0, 0) for i, u, h in rows], SCHEMA)
    return {r.page_id: r for r in judge_urls(pages, rule_table(spark, rules), **settings).collect()}


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://A.Example.COM/en/1?x=/fr/", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://m.www.example.com/en/1", "m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://x.com?q=1", "x.com", "", None, "allow"),
    ("http://x.net/es/#top", "x.net", "/es/", "net/es/", "block"),
    ("ftp://x.org/ES/a://b", "x.org", "/ES/a://b", None, "allow"),
    ("http://É.net/fr/", "É.net", "/fr/", "net/fr/", "block"),
    ("no scheme.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_rules(spark, url, host, path, rule, verdict):
    row = judged(spark, [(1, url, None)])[1]
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_distrust_runs_back_along_links_and_trust_forward(spark):
    rules = [("good.com", "", "allow"), ("bad.com", "", "block")]
    got = judged(spark, [
        (1, "http://good.com/", '<a href="http://friend.org/">'), (2, "http://bad.com/", "visit victim.org"),
        (3, "http://farm.org/", '<a href="//BAD.com/x">'), (4, "http://behind.org/", "see farm.org"),
        (5, "http://friend.org/", ""), (6, "http://victim.org/", None), (7, "http://alone.org/", "unknown.host.org"),
    ], rules)
    assert {i: r.verdict for i, r in got.items()} == {
        1: "allow", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}
    # One damped step from the seed, and two.
    assert got[3].distrust == pytest.approx(0.15 * 0.85)
    assert got[4].distrust == pytest.approx(0.15 * 0.85**2)
    assert got[5].trust == pytest.approx(0.15 * 0.85)


def test_distrust_reaches_the_end_of_a_long_chain_and_settles_in_a_circle(spark):
    rules = [("h0.org", "", "block")]
    chain = [(i, f"http://h{i}.org/", f"see h{i - 1}.org") for i in range(1, 14)]
    got = judged(spark, [(0, "http://h0.org/", ""), *chain], rules)
    assert {r.verdict for r in got.values()} == {"block"}
    assert got[13].distrust == pytest.approx(0.15 * 0.85**13)
    got = judged(spark, [(0, "http://h0.org/", "see h1.org"), (1, "http://h1.org/", "see h0.org")], rules)
    assert got[0].distrust == pytest.approx(0.15 / (1 - 0.85**2), rel=1e-3)


def test_a_blocked_section_does_not_block_the_rest_of_a_larger_host(spark):
    paths = {"large.net": ["/es/1", "/en/1", "/en/2", "/de/1"], "half.net": ["/fr/1", "/en/1"], "most.net": ["/es/1", "/fr/1", "/en/1"]}
    urls = [f"http://{host}{path}" for host, found in paths.items() for path in found]
    got = judged(spark, [(i, url, "") for i, url in enumerate(urls)])
    blocked = {urls[i] for i, r in got.items() if r.verdict == "block"}
    assert blocked == {u for u in urls if "/es/" in u or "/fr/" in u} | {"http://most.net/en/1"}


def page_rank(links, seeds):
    """Plain personalised PageRank: ``links[i, j]`` pages of host i name host j."""
    leaving = links.sum(axis=1, keepdims=True)
    share = np.divide(links, leaving, out=np.zeros_like(links), where=leaving > 0)
    scores = seeds
    for _ in range(300):
        scores = 0.15 * seeds + 0.85 * scores @ share
    return scores


def test_random_links_give_the_page_rank(spark):
    draw = np.random.default_rng(8)
    links = (draw.random((20, 20)) < 0.12).astype(float)
    np.fill_diagonal(links, 0)
    rules = [(f"h{i}.org", "", "allow" if i < 3 else "block") for i in range(5)]
    got = judged(spark, [(i, f"http://h{i}.org/", " ".join(f"h{j}.org" for j in np.flatnonzero(row))) for i, row in enumerate(links)], rules)
    trusted, blocked = np.zeros(20), np.zeros(20)
    trusted[:3], blocked[3:5] = 1 / 3, 1 / 2
    assert [got[i].trust for i in range(20)] == pytest.approx(page_rank(links, trusted), rel=2e-3)
    assert [got[i].distrust for i in range(20)] == pytest.approx(page_rank(links.T, blocked), rel=2e-3)


def test_any_html_is_read_in_time(spark):
    # Made-up pages of very long words and labels.
    start = time.perf_counter()
    pages = ["a." * 20_000, "x" * 1_000_000, "a-" * 500_000, f"{'.' * 100_000}b.org{'-' * 100_000}"]
    got = judged(spark, [*((i, f"http://h{i}.org/", page) for i, page in enumerate(pages)), (9, "http://b.org/", "")],
                 [("b.org", "", "block")])
    assert time.perf_counter() - start < 30
    assert {i for i, r in got.items() if r.verdict == "block"} == {3, 9}


def test_repeated_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", "", 0, 0)] * 2, SCHEMA)
    assert judge_urls(pages, rule_table(spark, SITE_RULES)).count() == 2
    assert judge_urls(pages.limit(0), rule_table(spark, SITE_RULES)).count() == 0
