"""Allow and block rules over web addresses.

A rule such as ``example.org/es/`` holds for a host, all of its subdomains, and the
paths that start with its own.  With the labels of a host reversed, a rule covers one
interval of the sorted hosts, and two intervals are either nested or apart.  Rules and
addresses are sorted together; a sweep over them keeps the rules whose interval is
open, one level for each number of labels, and the longest of those that fit the path
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Closes each label of a reversed host.  A host that has this character, or the one used to
# mark it, gets both written out, so that no label ends early.
LABEL_END, MARK = "\u0001", "\u0002"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in
    lower case; empty without ``://`` or for a null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or for a null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    plain = F.replace(F.replace(host, F.lit(MARK), F.lit(MARK + "b")), F.lit(LABEL_END), F.lit(MARK + "a"))
    return F.concat(F.array_join(F.reverse(F.split(plain, r"\.")), LABEL_END), F.lit(LABEL_END))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """A table (verdict, rule) from pairs such as ``("block", "example.org/es/")``."""
    rows = [F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules]
    if not rows:
        return spark.range(0).select(F.lit("").alias("verdict"), F.lit("").alias("rule"))
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, url: str, rules: DataFrame, otherwise: str = "allow",
               lanes: int | None = None) -> DataFrame:
    """``pages`` with host, path, the ``rule`` that decides and its ``verdict``.

    ``rules`` has the columns verdict and rule; null rules are ignored.  The longest
    fitting rule wins, between equally long ones that of the longer host, then the
    greater text.  Addresses that no rule fits get a null rule and the verdict
    ``otherwise``.  Columns of ``pages`` with one of the four names are replaced.

    Addresses are dealt over ``lanes`` by a hash of their whole row, and each lane
    sweeps over all rules, so a popular host is shared among the lanes.
    """
    spark = pages.sparkSession
    lanes = lanes or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    opened = (rules.filter(F.col("rule").isNotNull())
              .select(_reversed_host(own).alias("key"), F.struct(
                  F.length("rule").alias("length"), F.length(own).alias("host_length"), "rule", "verdict",
                  F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path")).alias("rule"))
              .groupBy("key").agg(F.collect_set("rule").alias("rules"))
              .withColumn("depth", F.size(F.split("key", LABEL_END))))
    depths = [row.depth for row in opened.select("depth").distinct().collect()]

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    arrivals = pages.select(
        F.struct(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")).alias("page"),
        F.pmod(F.xxhash64(*kept), F.lit(lanes)).cast("int").alias("lane"))
    arrivals = arrivals.withColumn("key", _reversed_host(F.col("page.host")))
    everywhere = opened.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    swept = arrivals.unionByName(everywhere, allowMissingColumns=True)
    so_far = (Window.partitionBy("lane").orderBy("key", F.col("page").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Intervals of one depth lie apart, so only the last one opened can still be open.
    levels = [F.last(F.when(F.col("depth") == depth, F.struct("key", "rules")), ignorenulls=True).over(so_far)
              for depth in sorted(depths)]
    if not levels:
        return arrivals.select("page.*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    stacked = swept.withColumn("stack", F.array(*levels)).filter(F.col("page").isNotNull())
    still_open = F.filter("stack", lambda level: F.col("key").startswith(level["key"]))
    fitting = F.filter(F.flatten(F.transform(still_open, lambda level: level["rules"])),
                       lambda rule: F.col("page.path").startswith(rule["path"]))
    return (stacked.withColumn("best", F.array_max(fitting))
            .select("page.*", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
