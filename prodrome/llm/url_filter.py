"""Filter crawled pages by host and path rules and by an arbitrarily large URL blocklist.

Rules and blocklisted URLs become keys in one lookup table, and a size-bounded blocked Bloom filter over those keys is
sent to every task. Each page probes it with its canonical URL and with every host suffix and path prefix that a rule
could match. Most pages have no hit and are allowed without a shuffle. Candidate hits go through an exact hash join with
the keys to remove false positives.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.basics import make_arrow_udf, let, typed_literal
from prodrome.llm.arrays import flatten_lists, to_list_array
from prodrome.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from prodrome.llm.corpus import text_or_empty
from prodrome.operators.relational import lookup_join
from prodrome.runtime import collect_bounded, materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|ref|fbclid|gclid)(=|\z)"
_MAX_RULE_SHAPES = 10_000


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return _ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, ports 80 and 443, trailing dots and slashes, tracking parameters and the
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        F.substring_index(extract_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    path = F.rtrim(extract_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` for each row of ``pages``.

    A rule (see ``RULES_SCHEMA``) matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins; ties go to the longer host, then to "block". If no rule matches, ``rule`` is null and the page
    is blocked if a ``url`` in ``blocklist`` has the same canonical form.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. URLs are never truncated, duplicate
    rows are preserved, extra columns are ignored, and any input may be empty. Rules and blocklisted URLs without a host
    are ignored, a null rule path is treated as empty, and an unknown verdict fails the job.
    """
    classified = _apply_rules(
        pages.select("page_id", "url"), rules, blocklist, bits_per_key
    )
    url_parts = [
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    ]
    return classified.select("page.page_id", *url_parts, "rule", "verdict", "is_listed")


def drop_blocked(pages: DataFrame, rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the rows of ``pages`` that ``classify_urls`` allows, preserving all columns."""
    return (
        _apply_rules(pages, rules, blocklist, BITS_PER_KEY)
        .filter(F.col("verdict") == ALLOW)
        .select("page.*")
    )


def _apply_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame, bits_per_key: float
) -> DataFrame:
    with scratch_tables(pages.sparkSession) as materializer:
        lookup_table = materializer(_build_lookup_table(rules, blocklist))
        bloom = BlockedBloomFilter(lookup_table.select(F.xxhash64("key")), bits_per_key)
        keyed = pages.select(
            F.struct("*").alias("page"),
            "url",
            _build_lookup_keys(F.col("url"), lookup_table).alias("keys"),
        )
        probed = keyed.withColumn("keys", _filter_keys_by_bloom(bloom, F.col("keys")))
        unmatched, candidates = (
            probed.filter((F.size("keys") > 0) == has_hits)
            for has_hits in (False, True)
        )

        # The join keys may be heavily skewed towards one rule or URL; ``lookup_join`` broadcasts or salts.
        matches = lookup_join(
            candidates.select("url", F.explode("keys").alias("key")),
            lookup_table,
            "key",
            "url",
            how="inner",
        )
        match_aggs = [
            F.max("fit").alias("fit"),
            F.bool_or(F.col("fit").isNull()).alias("is_listed"),
        ]
        resolved = lookup_join(
            candidates.drop("keys"),
            materialize(matches.groupBy("url").agg(*match_aggs)),
            "url",
            "page.page_id",
        )
    is_listed = F.coalesce("is_listed", F.lit(False))
    verdict = F.coalesce("fit.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW))
    all_pages = resolved.unionByName(unmatched.drop("keys"), allowMissingColumns=True)
    return all_pages.select(
        "page",
        "url",
        "fit.rule",
        verdict.alias("verdict"),
        is_listed.alias("is_listed"),
    )


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return one row per ``key``. Rule keys carry a ``fit`` struct, and the largest takes precedence."""
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    is_valid_verdict = F.col("verdict").isin(ALLOW, BLOCK)
    rule_match = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        F.when(is_valid_verdict, F.col("verdict"))
        .otherwise(F.raise_error("a rule must allow or block"))
        .alias("verdict"),
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
    )
    rule_entries = rules.filter(host != "").select(
        _rule_key(host, path).alias("key"), rule_match.alias("fit")
    )
    blocklist_entries = blocklist.select(
        canonicalize_url(F.col("url")).alias("key")
    ).dropna()
    return (
        rule_entries.unionByName(blocklist_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.max("fit").alias("fit"))
    )


def _build_lookup_keys(url: Column, lookup_table: DataFrame) -> Column:
    """Return a URL's canonical form plus its key for each rule shape (host label count, path length)."""
    shapes = lookup_table.dropna().select(
        "fit.n_labels", F.expr("fit.length - fit.host_length").alias("path_length")
    )
    shapes = collect_bounded(
        shapes.distinct(), _MAX_RULE_SHAPES, "the list of rule shapes"
    ).to_pylist()

    def build_rule_keys(url_parts: Column) -> Column:
        def build_key(shape: Column) -> Column:
            domain = F.call_function(
                "substring_index", url_parts.host, F.lit("."), -shape.n_labels
            )
            return _rule_key(domain, F.left(url_parts.path, shape.path_length))

        return F.transform(
            typed_literal(shapes, "array<struct<n_labels: int, path_length: int>>"),
            build_key,
        )

    rule_keys = let(
        F.struct(extract_host(url).alias("host"), extract_path(url).alias("path")),
        build_rule_keys,
    )
    return F.array_compact(
        F.array_append(F.array_distinct(rule_keys), canonicalize_url(url))
    )


def _filter_keys_by_bloom(bloom: BlockedBloomFilter, keys: Column) -> Column:
    """Return the keys that the Bloom filter might contain. Only their hashes are sent to the Python worker."""

    def probe(hashes: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(hashes)
        return to_list_array(bloom.might_contain(np.asarray(values)), offsets)

    hit_mask = make_arrow_udf(probe, "array<boolean>")(
        F.transform(keys, lambda key: F.xxhash64(key))
    )
    return F.array_compact(
        F.zip_with(keys, hit_mask, lambda key, is_hit: F.when(is_hit, key))
    )


def _rule_key(host: Column, path: Column) -> Column:
    # "#" never appears in a host or canonical URL, so rule keys cannot collide with blocklist keys.
    return F.concat(host, F.lit("#"), path)


def _part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group_index)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
