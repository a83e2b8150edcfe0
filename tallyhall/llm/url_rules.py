"""URL allowlists and blocklists, applied with a sort-merge range join using only DataFrame operations.

With host labels reversed, a host and all its subdomains share a key prefix, so they form one interval in key
order. The same holds for paths under a host. These intervals can nest but never partially overlap, so a sweep
line over the sorted interval endpoints and pages needs only a stack to track the rules that match each page. The
first sweep finds the rule hosts that match each page, and the second finds the longest matching path for each.

Rules are never broadcast, so a list may be as large as the crawl. The sweep runs in parallel over range
partitions. A rule is replicated to every partition it overlaps, and a skewed host or URL is split across many.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    try_element_at,
    xxhash64,
)

from tallyhall.llm.ranges import RangePartitioner
from tallyhall.operators.joins import lookup_join
from tallyhall.session import saved

_PUSH, _POP = 1, -1
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best matching `rule` (host and path, or null) and `verdict`.

    `rules` has `host`, `path` and `verdict` ("allow" or "block"). A rule matches its host and all subdomains if its
    path is a prefix of the page's. The longest rule takes precedence, with ties going to the longer host, then to block.
    Unmatched pages get `default`. A null path matches all paths; rules without a host or valid verdict are ignored.

    The host runs from the first "://" to "/", "?" or "#", with A-Z lower-cased, and the path from there to "?"
    or "#". Both are empty if the url is null or has no "://". Pages are deduplicated on id, host and path.
    """
    if default not in ("allow", "block"):
        raise ValueError("The default verdict is 'allow' or 'block'.")
    valid_rules = (
        rules.filter("host is not null and verdict in ('allow', 'block')")
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    host_rules = valid_rules.select(
        _reversed_host_key(col("host")).alias("key"), col("host").alias("rule")
    ).distinct()
    pages_by_host = pages.select(_parse_page_url()).select(
        _reversed_host_key(col("page.host")).alias("key"), "page"
    )
    host_matches = match_prefixes(pages_by_host, host_rules).select(
        "page", explode_outer("stack").alias("host")
    )

    rule_name = concat("host", "path")
    rule = struct(length(rule_name), length("host"), "verdict", rule_name.alias("name"))
    path_rules = valid_rules.select(
        concat_ws("#", "host", "path").alias("key"), rule.alias("rule")
    )
    pages_by_path = host_matches.select(
        concat("host", lit("#"), "page.path").alias("key"), "page"
    )
    longest_match = F.max(try_element_at("stack", lit(-1)))
    best_matches = (
        match_prefixes(pages_by_path, path_rules)
        .groupBy("page")
        .agg(longest_match.alias("rule"))
    )
    verdict = coalesce("rule.verdict", lit(default))
    return best_matches.select(
        "page.*", col("rule.name").alias("rule"), verdict.alias("verdict")
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows of `pages` that `apply_url_rules` allows, preserving all columns and duplicates."""
    blocked = apply_url_rules(pages, rules, default).filter("verdict = 'block'")
    blocked_keys = blocked.select(struct("page_id", "host", "path").alias("page"))
    return lookup_join(
        pages.select(_parse_page_url(), struct("*").alias("row")),
        blocked_keys,
        ["page"],
        "left_anti",
    ).select("row.*")


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `page` in `points` with a `stack` of every `rule` whose `key` is a prefix of its own, shortest first.

    The keys in `prefixes` must be unique. A point with a null key matches no prefix.
    """
    # Break ties with the point's hash so that a skewed key can be split across several partitions.
    points = saved(
        points.select(
            _sweep_position(col("key"), xxhash64("page")).alias("position"), "page"
        ),
        "points",
    )
    upper_bound = concat(col("key").cast("binary"), lit(_UPPER_BOUND_SENTINEL))
    intervals = prefixes.select(
        _sweep_position(col("key")).alias("position"),
        _sweep_position(upper_bound).alias("end"),
        "rule",
    )
    intervals = saved(intervals, "intervals")
    partitioner = RangePartitioner(
        points.select("position").union(intervals.select("position")), "position"
    )

    overlapping_ranges = explode(
        sequence(partitioner.of(col("position")), partitioner.of(col("end")))
    )
    endpoints = intervals.withColumn("range", overlapping_ranges).selectExpr(
        "range", f"stack(2, position, {_PUSH}, end, {_POP}) as (position, step)", "rule"
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = coalesce(F.sum("step").over(running_window), lit(0)).cast("int")
    max_depth = (
        endpoints.select(depth.alias("depth")).select(F.max("depth")).first()[0] or 1
    )

    # The running depth is the stack pointer, and each slot holds the rule last pushed at its depth.
    pushed_rules = (
        expr(f"if(step = {_PUSH} and depth = {slot + 1}, rule, null)")
        for slot in range(max_depth)
    )
    slots = array(
        *(last(rule, ignorenulls=True).over(running_window) for rule in pushed_rules)
    )
    return (
        endpoints.unionByName(
            points.withColumn("range", partitioner.of(col("position"))),
            allowMissingColumns=True,
        )
        .repartitionById(partitioner.count, "range")
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(slots, 1, col("depth")))
        .filter("step is null")
        .select("page", "stack")
    )


def _parse_page_url() -> Column:
    url, pattern = coalesce(col("url").cast("string"), lit("")), "://([^/?#]*)([^?#]*)"
    return struct(
        col("page_id").cast("long").alias("page_id"),
        _ascii_lower(regexp_extract(url, pattern, 1)).alias("host"),
        regexp_extract(url, pattern, 2).alias("path"),
    ).alias("page")


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    """Convert "www.example.com" to "com.example.www.". The trailing dot prevents a prefix match inside a label."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _sweep_position(key: Column, tie_break: Column | None = None) -> Column:
    """Build the sweep's sort key. Interval endpoints have a null tie-break, so they sort before points with that key."""
    return struct(
        key.cast("binary").alias("key"), lit(tie_break).cast("long").alias("tie_break")
    )
