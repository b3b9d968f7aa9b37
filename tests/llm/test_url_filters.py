"""Verdicts on URLs against a plain loop over all rules."""

import random

import pytest
from pyspark.sql import functions as F

from pitwall.llm import url_filters

RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("b.example.com", "", "allow"), ("b.example.com", "", "block"), ("x.org", "/fr/a", "block"), (None, "/", "block"),
         ("", "/", "block"), ("a.b", "/c", "block"), ("b", "/cde", "allow"), ("pills.com", "/ok", "allow")]
URLS = [None, "", "example.net/en/", "http://", "http://net", "http://net/", "HTTP://EXAMPLE.NET/en/?a=http://net/x#y", "//a://net/",
        "http://notnet.com/de/", "http://x.org/fr/abc", "http://x.org/fr/b", "ftp://b.example.com", "http://b.example.com?de/",
        "http://a.b/cdef", "http://cheap-pills.com/ok", "http://cheap-pills.com/", "http://.net/", "http://ünet/\n/", "http://a\nb.net/ü",
        "http://" + "a." * 3000 + "net/en/" + "b" * 100_000]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    ends = [i for i, c in enumerate(rest) if c in "/?#"]
    host, tail = (rest[:ends[0]], rest[ends[0]:]) if ends else (rest, "")
    host = host.translate({ord(a): a.lower() for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    path = tail.split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h.lower() + p, v == "block") for h, p, v in RULES
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    if fits:
        best = max(fits)
        return host, path, best[2], "block" if best[3] else "allow"
    return host, path, None, "block" if any(w in host for w in url_filters.SPAM_WORDS) else "allow"


@pytest.fixture(scope="module")
def urls():
    rng = random.Random(5)
    names, paths = ["a", "b", "net", "org", "x", "example", "com", "pills"], ["", "/", "/en/", "/de/", "/fr/", "/fr/a", "/c", "/cde", "?x=/"]
    made = [f"http://{'.'.join(rng.choices(names, k=rng.randint(1, 4)))}{''.join(rng.choices(paths, k=rng.randint(1, 3)))}" for _ in range(500)]
    return [*URLS, *made, *made[:5]]


@pytest.mark.parametrize("max_filter_bytes", [url_filters.MAX_FILTER_BYTES, 0])
def test_verdicts_equal_a_loop_over_all_rules(spark, urls, max_filter_bytes):
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_filters.judge(pages, rules, max_filter_bytes=max_filter_bytes).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((u, *expected(u))) for u in urls)


def test_cascade_is_exact_for_many_keys(spark):
    """With every third key listed, many levels are needed."""
    keys = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"), "id")
    cascade = url_filters.build_cascade(keys.where("id % 3 = 0"), keys)
    assert len(cascade.levels) > 3
    assert keys.where(cascade.holds(F.col("key")) != (F.col("id") % 3 == 0)).count() == 0


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    one = spark.createDataFrame([("http://a.b/c",)], "url string")
    assert url_filters.judge(one, none).collect()[0][1:] == ("a.b", "/c", None, "allow")
    assert url_filters.judge(one.limit(0), spark.createDataFrame(RULES, none.schema)).count() == 0
