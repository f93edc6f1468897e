"""Allowing or blocking web addresses by rules and by learned path templates.

Fixed rules come first. Other addresses are judged by a tree of path templates
for each host: path segments that take many values become wildcards, branches
whose labelled share of bad pages doesn't differ from their parent's are merged
with it, and a template is blocked if most of its labelled pages are bad, after
smoothing with the overall share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.words import checkpointed

#: A segment is a wildcard where its parent has more different ones than this.
MAX_BRANCHES = 30
#: Labelled pages that the overall share of bad pages counts for.
SMOOTHING = 10.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` in lower case, and the path after it."""
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                        "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(url, parts, 2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``verdict, rule``; null if none does.

    A rule such as ``("block", "example.com/en/")`` fits the host, all of its
    subdomains, and paths that start with ``/en/``.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
                       ).otherwise(found)
    return found


def _shape(host: Column, path: Column) -> Column:
    """The host and all path segments, joined by ``/``. Numbers, dates and long
    hexadecimal names always vary, so they are wildcards."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.concat_ws("/", host, F.transform(segments, lambda s: F.when(
        s.rlike(r"\d{2,}|^\d+|^[0-9a-fA-F-]{16,}$"), "*").otherwise(s)))


def learn_templates(shapes: DataFrame) -> DataFrame:
    """``shape, template, share``: the template of each shape and its share of bad pages.

    ``shapes`` has one row per ``shape``, with its labelled pages ``n`` and the bad
    ones among them, ``n_bad``. The tree grows by one segment at a time, down to
    where all paths below a node are alike. Shares are smoothed; a branch without
    labels has the share of the one above, and hosts without labels have none.
    """
    overall = shapes.agg(F.sum("n_bad") / F.sum("n")).first()[0] or 0.0
    growing = shapes.select("shape", "n", "n_bad", F.split("shape", "/").alias("segments"),
                            F.substring_index("shape", "/", 1).alias("node"),
                            F.lit(None).cast("double").alias("upper"),
                            F.lit(None).cast("long").alias("n_upper"))
    total, bad, upper = F.col("total"), F.col("bad"), F.col("upper")
    own = (bad + SMOOTHING * F.coalesce(upper, F.lit(overall))) / (total + SMOOTHING)
    # A branch stands for itself only if it differs from its parent by more than
    # two standard errors. With the same labelled pages, it is its parent.
    differs = F.abs(bad - upper * total) > 2 * F.sqrt(upper * (1 - upper) * total)
    share = (F.when(upper.isNull() & (total > 0), own).when(total == F.col("n_upper"), upper)
             .when(differs, own).otherwise(upper))
    finished, depth = [], 1
    while True:
        segment = F.get("segments", F.lit(depth))
        rest = F.slice("segments", depth + 1, F.size("segments"))
        nodes = growing.groupBy("node").agg(
            F.sum("n").alias("total"), F.sum("n_bad").alias("bad"), F.max("upper").alias("upper"),
            F.max("n_upper").alias("n_upper"), F.approx_count_distinct(segment).alias("branches"),
            (F.min(F.xxhash64(rest)) < F.max(F.xxhash64(rest))).alias("forks"))
        nodes = nodes.select("node", "total", "branches", "forks", share.alias("share"))
        level = checkpointed(growing.drop("upper", "n_upper").join(nodes, "node")
                             .withColumn("grows", F.col("forks") & segment.isNotNull()))
        finished.append(level.where(~F.col("grows")).select(
            "shape", F.concat_ws("/", F.col("node"), rest).alias("template"), "share"))
        growing = level.where("grows").select(
            "shape", "n", "n_bad", "segments",
            F.concat_ws("/", "node", F.when(F.col("branches") > MAX_BRANCHES, "*").otherwise(segment))
            .alias("node"), F.col("share").alias("upper"), F.col("total").alias("n_upper"))
        if growing.isEmpty():
            return reduce(DataFrame.unionAll, finished)
        depth += 1


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]],
                threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every page's ``url``.

    ``labelled`` has ``page_id`` and ``bad`` (1 or 0) for some pages. ``verdict``
    is ``allow`` or ``block``: that of the longest fitting rule, else ``block`` if
    the template's share of bad pages exceeds ``threshold``. Null addresses and
    those without ``://`` have an empty host and path. Addresses of which nothing
    is known are allowed. Rows that share a ``page_id`` share its label.
    """
    host, path = host_and_path(F.col("url"))
    labels = labelled.groupBy("page_id").agg(F.max("bad").cast("double").alias("bad"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), _shape(host, path).alias("shape"))
    # Pages of one shape are counted first, so a host costs its shapes, not its pages.
    shapes = checkpointed(rows.join(labels, "page_id", "left").groupBy("shape").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("n_bad")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("share") > threshold, "block").otherwise("allow")
    return (rows.join(learn_templates(shapes), "shape").withColumn("found", rule)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce(F.col("found.verdict"), learned).alias("verdict"), "template"))
