"""Tests for URL classification against a brute-force reference, and for the Bloom filter. All URLs are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from prodrome.llm import queries, url_filter
from prodrome.llm.bloom import BlockedBloomFilter
from prodrome.operators import relational
from prodrome.runtime import create_local_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS, plain_words
from tests.support import assert_same_rows

RULES = [
    *queries.URL_RULES,
    ("block", "A.Example.org", None),
    ("allow", "a.example.com", "/d"),
    ("allow", "example.com", "/de/"),
    ("block", None, "/"),
    ("block", "", ""),
]


def make_pages_df(spark, urls):
    pages_df = create_local_dataframe(
        spark, urls, "page_id bigint, url string"
    ).repartition(2)
    return pages_df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMNS, "host", "page", "keys", "verdict")
        ),
    )


def make_filter_list_dfs(spark, rules, urls):
    return create_local_dataframe(
        spark, rules, url_filter.RULES_SCHEMA
    ), create_local_dataframe(spark, [[url] for url in urls], "url string")


def reference_verdict(page_id, url, is_listed):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = "".join(plain_words(host_and_path.partition("/")[0], "(?s).+"))
    path = host_and_path[len(host) :]
    rules = [(verdict, h.lower(), p or "") for verdict, h, p in RULES if h]
    matches = [
        (len(h + p), len(h), v, h + p)
        for v, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matches, default=("block" if is_listed else "allow", None))
    return {
        "page_id": page_id,
        "host": host,
        "path": path,
        "rule": rule,
        "verdict": verdict,
        "is_listed": is_listed,
    }


@pytest.mark.parametrize("is_overfull", [False, True])
def test_verdicts_match_reference_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, is_overfull
):
    rng = random.Random(2)
    hosts = [
        "net",
        "xnet",
        "example.net",
        "M.Example.NET",
        "example.com",
        "a.example.com",
        "b.a.example.org",
        "x.org",
    ]
    hosts += [
        "example.net:8080",
        "example.net.",
        ".net",
        "\u00c9.example.com",
        "",
        "line\nbreak.net",
    ]
    paths = [
        "/en/",
        "/en",
        "/EN/",
        "/de/",
        "/d",
        "/fr/",
        "/",
        "/x://example.com/de/",
        "?q=/en/",
        "/\u00e9/",
    ]
    urls = [
        (i, f"https://{rng.choice(hosts)}{rng.choice(paths)}{i}#/de/")
        for i in range(1500)
    ]
    blocklist = {url for _, url in urls[::3] if not re.match("https://[/?]", url)}
    urls += [
        (None, "http://example.net"),
        (1, None),
        (2, ""),
        (3, "example.net/de/"),
        urls[0],
        urls[0],
    ]
    urls += [(4, f"http://{'a.' * 50_000}example.com/de/{'b' * 100_000}")]
    if is_overfull:
        monkeypatch.setattr(relational, "fits_broadcast", lambda *_: False)
    filter_dfs = make_filter_list_dfs(
        spark, RULES, [*blocklist, *blocklist, None, "", "no host"]
    )
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, urls), *filter_dfs, bits_per_key=0.1 if is_overfull else 16
    )
    assert_same_rows(
        classified_df,
        [reference_verdict(page_id, url, url in blocklist) for page_id, url in urls],
    )


def test_drops_blocklisted_urls_after_normalization(spark):
    equivalent_urls = [
        "http://shop.test/a?x=1&y=2",
        "HTTPS://me@WWW.Shop.test.:443/a/?y=2&utm_source=feed&&x=1&ref=z#top",
    ]
    other_urls = [
        "http://shop.test/A?x=1&y=2",
        "http://shop.test/a?x=1",
        "http://m.shop.test/a?x=1&y=2",
        None,
    ]
    pages_df = make_pages_df(spark, enumerate(equivalent_urls + other_urls))
    allowed_df = url_filter.drop_blocked(
        pages_df, *make_filter_list_dfs(spark, [], ["https://www.shop.test/a/?y=2&x=1"])
    )
    assert_same_rows(allowed_df, pages_df.filter("page_id >= 2"))


def test_handles_empty_pages_and_empty_filter_lists(spark):
    assert (
        url_filter.classify_urls(
            make_pages_df(spark, []),
            *make_filter_list_dfs(spark, RULES, ["http://a.test"]),
        ).collect()
        == []
    )
    assert (
        url_filter.drop_blocked(
            make_pages_df(spark, [(1, "http://a.net/")]),
            *make_filter_list_dfs(spark, [], []),
        ).count()
        == 1
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="must allow or block"):
        url_filter.classify_urls(
            make_pages_df(spark, []),
            *make_filter_list_dfs(spark, [("maybe", "net", "/")], []),
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(-10_000, 10_000))
    assert bloom.might_contain(np.arange(-10_000, 10_000)).all()
    assert bloom.might_contain(np.arange(10_000, 210_000)).mean() < 0.003
    assert (
        BlockedBloomFilter(spark.range(20_000), max_bytes=64)
        .might_contain(np.arange(20_000))
        .all()
    )
