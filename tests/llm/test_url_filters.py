"""Verdicts must equal those of trying every rule on every URL."""

import random
import re

import numpy as np
import pytest

from riskloom.llm.url_filters import SITE_RULES, BloomFilter, FilterCascade, UrlRule, judge_urls, page_verdicts


def plain(url, rules):
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if host and (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.key), len(r.host)), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


def test_odd_urls(spark):
    urls = [
        None, "", "no scheme", "http://", "https://WWW.Example.COM/en/x", "http://example.com/en/", "http://a.example.com/en/?q=://b.net/es/", "http://example.com",
        "//x.com/a", "http://x.net/es/1#a", "http://x.net/es", "ftp://com/", "http://ÄB.com/é", "http://user@x.com:80/a\nb", "http://.com/", "http://xcom/", "http://a..com./x",
    ]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[4], "x")], "page_id long, url string, host string")
    found = sorted((tuple(r) for r in judge_urls(rows, SITE_RULES).collect()), key=str)
    assert found == sorted([(i, *plain(u, SITE_RULES)) for i, u in enumerate(urls)] + [(0, *plain(urls[4], SITE_RULES))], key=str)
    assert judge_urls(rows.limit(0), SITE_RULES).count() == 0


def test_many_rules(spark):
    draw = random.Random(9)
    host = lambda: ".".join(draw.choice("abcde") for _ in range(draw.randint(1, 4)))
    path = lambda: draw.choice(["", "/", "/x", "/x/", "/xy/z", "/q"])
    rules = {r.key: r for r in (UrlRule(draw.choice(["allow", "block"]), host(), path()) for _ in range(400))}.values()
    urls = [f"http://{host()}{path()}{path()}" for _ in range(2000)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), list(rules)).collect()
    assert sorted(tuple(r) for r in found) == [(i, *plain(u, rules)) for i, u in enumerate(urls)]


def test_cascade_is_exact():
    keys = np.random.default_rng(4).integers(0, 1 << 63, (30_000, 2), np.uint64)
    listed, others = keys[:5_000], keys[5_000:]
    first = BloomFilter(listed, 0.2, 0)
    cascade = FilterCascade(first, listed, others[first.accepts(others)])
    assert len(cascade.levels) > 3
    assert cascade.has(listed).all() and not cascade.has(others).any()


def test_table(spark, smoke_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{smoke_dir}/pages.parquet").collect()}
    assert {r[0]: tuple(r)[1:] for r in page_verdicts(spark, smoke_dir).collect()} == {k: plain(u, SITE_RULES) for k, u in urls.items()}


def test_bad_rules(spark):
    rows = spark.createDataFrame([(1, "http://a/")], "page_id long, url string")
    with pytest.raises(ValueError):
        judge_urls(rows, [UrlRule("allow", "a"), UrlRule("block", "a")])
    with pytest.raises(ValueError):
        judge_urls(rows, [UrlRule("allow", "a", "x")])
