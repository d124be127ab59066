"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is written with its labels reversed and a dot after each, so that a domain and all
its subdomains form one interval of sorted keys: `net.example.` up to `net.example/`. Rules
are nested intervals. Going through URLs and interval ends in order, the rules in force
change only where an interval opens or closes, and there the whole stack of open intervals
is known in advance. A URL takes the stack of the last such point before it and, from it,
the longest rule whose path fits.

URLs are dealt evenly over groups, whatever their hosts, and each group gets all interval
ends. So a host with many pages is spread over all tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """The part between `://` and the path, with A-Z lower-cased; empty without `://`."""
    found = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """The path of a URL without query and fragment; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(name: Column) -> Column:
    """Sort key of a host: labels from the top level down, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(name, r"\.")), "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Points at which the rules in force change: key and stack, the longest rule first."""
    rules = rules.select(
        F.col("host"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.col("verdict"),
            F.col("path"),
            F.concat("host", "path").alias("rule"),
        ).alias("rule"),
    ).where("rule.rule is not null and rule.verdict is not null")
    labels = F.split("host", r"\.")
    domains = rules.select("host").distinct().withColumn("labels", labels)
    above = domains.select("host", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth"), "labels").select(
        F.col("host").alias("inner"),
        F.array_join(F.slice("labels", F.col("depth"), F.size("labels")), ".").alias("host"),
    )
    nested = above.join(rules, "host")
    outer = F.when(F.col("host") != F.col("inner"), F.col("rule"))
    stacks = nested.groupBy("inner").agg(
        F.sort_array(F.collect_set("rule"), asc=False).alias("opened"),
        F.sort_array(F.collect_set(outer), asc=False).alias("closed"),
    )
    start = host_key(F.col("inner"))
    end = F.concat(F.substring(start, F.lit(1), F.length(start) - 1), F.lit("/"))
    points = F.explode(F.array(F.struct(start.alias("key"), F.col("opened").alias("stack")), F.struct(end.alias("key"), F.col("closed").alias("stack"))))
    return stacks.select(points.alias("point")).select("point.*")


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    `rules` has host, path and verdict. A rule fits its host and all subdomains where the
    URL's path starts with the rule's. Returns the id column, host, path, rule (host and
    path of the rule, null if none fits) and verdict (the rule's, else `default`). A null
    URL, or one without `://`, has an empty host and path and fits no rule. Repeated rows
    are judged one by one, equal rules with different verdicts block. Rules with a null
    are ignored. Other columns are not read.
    """
    groups = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_column)
    rows = pages.select(
        F.pmod(F.xxhash64(id_column, url_column), F.lit(groups)).alias("group"),
        host_key(host(url)).alias("key"),
        F.lit(1).alias("kind"),
        F.col(id_column).alias("id"),
        host(url).alias("host"),
        path(url).alias("path"),
        F.lit(None).alias("stack"),
    )
    points = _stacks(rules).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
        "key",
        F.lit(0).alias("kind"),
        F.lit(None).alias("id"),
        F.lit(None).alias("host"),
        F.lit(None).alias("path"),
        "stack",
    )
    sweep = Window.partitionBy("group").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = rows.unionByName(points).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.get(F.filter("stack", lambda rule: F.col("path").startswith(rule["path"])), F.lit(0))
    return (
        swept.where("kind = 1")
        .withColumn("found", fitting)
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
        )
    )
