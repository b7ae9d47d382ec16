"""Allow or block URLs by host and path rules, using only built-in Spark functions.

As in the Safe Browsing protocol, each URL is expanded into a few lookup keys (host suffix plus path
prefix) that a rule could match. These are equi-joined to the rules on a four-byte prefix of their
SHA-256 digests, and each match is verified against the full digest. The cost per URL does not
depend on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from gpumeter.llm.columns import unique_column_name
from gpumeter.operators.joins import join_spread
from gpumeter.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Tables up to this measured size are broadcast. Larger ones use a skew-aware join.
MAX_BROADCAST_BYTES = 64 << 20

# Per-row overhead in a broadcast table, excluding string data.
_ROW_BYTES = 128

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small set of rules. Large sets should be read from files."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(inline(rows.cast(schema)))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``; ASCII letters are
    lowercased. The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is
    null or has no ``://``. Matching rules are ranked by longest rule, then longest host, then
    ``block`` over ``allow``. If none matches, ``rule`` is null and the verdict is ``default``.

    Args:
        pages: Any DataFrame with a URL column. All rows are preserved, including duplicates.
            Existing columns are kept unless an output column has the same name.
        rules: A DataFrame of any size with the columns of :class:`Rule`. Rules without a host or
            verdict are ignored, duplicates count once, and a null path matches every path.
        url_col: Name of the URL column.
        default: The verdict when no rule matches.
        prefix_bytes: Number of digest bytes used as the join key. Does not affect the result.
    """
    rules = _normalize_rules(rules)
    stats = _collect_rule_stats(rules)
    host = _ascii_lower(coalesce(regexp_extract(url_col, _HOST_AND_PATH, 1), lit("")))
    path = coalesce(regexp_extract(url_col, _HOST_AND_PATH, 2), lit(""))

    # Truncate URLs to the part any rule can match, then deduplicate so each is expanded only once.
    site_col = unique_column_name(pages, "site")
    match_col = unique_column_name(pages, "winner")
    site_key = concat(
        substring_index("host", ".", -stats.labels),
        substring("path", 1, stats.longest_path),
    )
    parsed = pages.withColumns({"host": host, "path": path}).withColumn(
        site_col, site_key
    )
    lookup_keys = _expand_lookup_keys(
        parsed.select(col(site_col).alias("site")).distinct(), stats
    )
    best_rules = materialize(
        _select_best_rules(lookup_keys, rules, stats, prefix_bytes), "url-rules"
    )
    matches = best_rules.toDF(site_col, match_col)
    (size_bytes,) = best_rules.agg(
        _estimate_bytes("site", "winner.rule", "winner.verdict")
    ).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        classified = parsed.join(broadcast(matches), site_col, "left")
    else:
        classified = join_spread(parsed, matches, site_col, [url_col], "left")
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    classified = classified.withColumns(
        {"rule": col(match_col)["rule"], "verdict": verdict}
    )
    return classified.drop(site_col, match_col)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256))


def _estimate_bytes(*string_cols: str) -> Column:
    return zeroifnull(F.sum(octet_length(concat(*string_cols)) + _ROW_BYTES))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .select("verdict", host.alias("host"), path.alias("path"))
        .withColumn("rule", concat("host", "path"))
    )


def _collect_rule_stats(rules: DataFrame) -> Row:
    """Collect the rules' size in bytes and the host suffix and path prefix lengths they match."""
    path_length = F.length("path")
    return rules.agg(
        _estimate_bytes("rule", "verdict").alias("size"),
        coalesce(F.max(size(split("host", r"\."))), lit(1)).alias("labels"),
        coalesce(F.max(path_length), lit(0)).alias("longest_path"),
        collect_set(path_length).alias("path_lengths"),
        collect_set(when(~col("path").endswith("/"), path_length)).alias("mid_segment"),
    ).first()


def _expand_lookup_keys(sites: DataFrame, stats: Row) -> DataFrame:
    """Return one row per combination of a site's host suffixes and path prefixes."""
    parts = sites.select(
        "site",
        split(substring_index("site", "/", 1), r"\.").alias("labels"),
        regexp_extract("site", "(?s)/.*", 0).alias("path"),
    )
    path = col("path")
    label_counts = sequence(lit(1), size("labels"))
    lengths = lit(sorted(stats.path_lengths)).cast("array<int>")
    lengths = F.filter(lengths, lambda length: length <= F.length(path))
    prefixes = F.filter(
        transform(lengths, lambda length: left(path, length)),
        lambda prefix: prefix.endswith("/") | F.length(prefix).isin(stats.mid_segment),
    )
    suffixes = transform(
        label_counts, lambda n: array_join(F.slice("labels", -n, n), ".")
    )
    return (
        parts.select(
            "site", prefixes.alias("prefixes"), explode(suffixes).alias("suffix")
        )
        .select("site", "suffix", explode("prefixes").alias("prefix"))
        .select("site", concat("suffix", "prefix").alias("expression"))
    )


def _select_best_rules(
    lookup_keys: DataFrame, rules: DataFrame, stats: Row, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence rule for each site with at least one match."""
    precedence = struct(
        F.length("rule").alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "rule",
    )
    rule_hashes = rules.select(
        _digest("rule").alias("rule_digest"), precedence.alias("precedence")
    )
    rule_hashes = rule_hashes.withColumn(
        "short_hash", substring("rule_digest", 1, prefix_bytes)
    )
    key_hashes = lookup_keys.select("site", _digest("expression").alias("digest"))
    key_hashes = key_hashes.withColumn(
        "short_hash", substring("digest", 1, prefix_bytes)
    )
    if stats.size <= MAX_BROADCAST_BYTES:
        candidates = key_hashes.join(broadcast(rule_hashes), "short_hash")
    else:
        candidates = join_spread(
            materialize(key_hashes, "url-expressions"),
            rule_hashes,
            "short_hash",
            ["site"],
        )
    # Digests have equal length, so startswith tests equality. Using == would add them to the join key.
    matches = candidates.filter(startswith("digest", "rule_digest"))
    return matches.groupBy("site").agg(F.max("precedence").alias("winner"))
