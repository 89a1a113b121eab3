"""URL allowlist and blocklist matching with a sort-merge range join, using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix
form an interval in sorted order. URLs and interval boundaries are sorted together, and a sweep line
tracks the stack of open intervals. One sweep finds the rule hosts that match each URL, and a second
finds the matching rule paths for each of those hosts. Rules are never broadcast, so there can be
any number of them, and a host with many pages is spread over many range partitions.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    collect_list,
    concat,
    explode_outer,
    ifnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from cellwake.operators.sweep import running
from cellwake.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# 0xFF never occurs in UTF-8, so appending it to a prefix bounds all keys with that prefix.
_PREFIX_END_SENTINEL = b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule table from (``verdict``, ``host``, ``path``) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.tvf.inline(typed_rows)


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _lower_ascii(regexp_extract(ifnull(url, lit("")), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(ifnull(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, winning ``rule`` and ``verdict`` for every row.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule wins, with ties going to the longer host, then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A rule with a null path matches every path, and
    one with a null host or verdict is ignored. Duplicate pages and null ids are evaluated normally.
    """
    parsed = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    # Materialize a unique row id so duplicate pages stay distinct and spread across partitions.
    parsed = materialize(parsed.withColumn("row", monotonically_increasing_id()))
    urls = parsed.select(struct("*").alias("point"))
    rules = rules.dropna(subset=["verdict", "host"]).select(
        "verdict",
        _lower_ascii("host").alias("host"),
        ifnull("path", lit("")).alias("path"),
    )

    host_prefixes = rules.select(
        _host_key("host").alias("key"), _host_key("host").alias("value")
    )
    host_matches = match_prefixes(
        urls.withColumn("key", _host_key("point.host")), host_prefixes
    )

    rule_name = concat("host", "path")
    rule = struct(length(rule_name), length("host"), "verdict", rule_name.alias("name"))
    path_prefixes = rules.select(
        _path_key(_host_key("host"), "path").alias("key"), rule.alias("value")
    )
    per_host = host_matches.select("point", explode_outer("stack").alias("rule_host"))
    per_host = per_host.select(
        "point", _path_key("rule_host", "point.path").alias("key")
    )
    path_matches = match_prefixes(per_host, path_prefixes)

    best_matches = path_matches.groupBy("point").agg(
        F.max(array_max("stack")).alias("rule")
    )
    verdict = ifnull("rule.verdict", lit(default)).alias("verdict")
    return best_matches.select(
        "point.page_id",
        "point.host",
        "point.path",
        col("rule.name").alias("rule"),
        verdict,
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``point`` with a ``stack`` holding the ``value`` of every prefix of its ``key``.

    The shortest prefix comes first. Duplicate prefixes keep their maximum value, and a point with
    a null key gets an empty stack. The stack only changes at interval boundaries, so it is
    forward-filled from the last boundary before each point.
    """
    key = col("key").cast("binary")
    boundaries = _build_boundary_stacks(
        prefixes.groupBy(key.alias("key")).agg(F.max("value").alias("value"))
    )
    # Boundaries have a null salt (``spread``), so they sort before points with the same key.
    salted_points = points.withColumns({"key": key, "spread": xxhash64("point")})
    events = salted_points.unionByName(
        materialize(boundaries), allowMissingColumns=True
    )
    filled = running(events, ["key", "spread"], sums=[], latest=["stack"])
    stack = ifnull("stack", array()).alias("stack")
    return filled.where("spread IS NOT NULL").select("point", stack)


def _build_boundary_stacks(prefixes: DataFrame) -> DataFrame:
    """Return the ``key`` and resulting ``stack`` at both interval boundaries of each distinct prefix.

    Prefix intervals nest, so opening one pushes its value into the next slot, and closing one only
    decrements the depth. Each slot up to the depth holds the value last pushed into it. Slots are
    stored as rows, so the query plan is independent of depth, which is bounded by the key length.
    """
    open_events = prefixes.withColumn("depth", lit(1))
    close_events = prefixes.select(
        concat("key", lit(_PREFIX_END_SENTINEL)).alias("key"), lit(-1).alias("depth")
    )
    boundaries = running(
        open_events.unionByName(close_events, allowMissingColumns=True),
        ["key"],
        sums=["depth"],
    )

    slots = boundaries.selectExpr(
        "*", "explode(sequence(least(1, depth), depth)) AS slot"
    )
    pushes = slots.selectExpr("slot", "key", "IF(slot = depth, value, NULL) AS value")
    filled = running(pushes, ["slot", "key"], sums=[], latest=["value"])
    entries = collect_list(when(col("slot") > 0, struct("slot", "value")))
    return filled.groupBy("key").agg(sort_array(entries)["value"].alias("stack"))


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column | str) -> Column:
    """Build a reverse-domain key, e.g. ``com.example.www.`` for ``www.example.com``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column | str, path: Column | str) -> Column:
    """Join a host key and path with a slash. Hosts never contain one, so keys cannot collide."""
    return concat(host_key, lit("/"), path)
