"""URL allow and block rules, applied by a sort-merge range join.

A rule names a host and a path prefix, such as ``example.org/es/``. It fits
every URL of that host or one of its subdomains whose path starts with the
rule's path. With the host's labels reversed (``org.example.``), a host and
its subdomains form one interval of the sort order. URLs and rules are
sorted together by that key; one sweep over the sorted rows keeps a stack of
the rules whose interval is open and gives each URL its longest fitting rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Rules are few next to URLs; each is copied to every lane of its top-level
# domain, so that a domain or host with most of the URLs spreads over tasks.
LANES = 256

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    lane, stack = None, []
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if (row.top, row.lane) != lane:
                lane, stack = (row.top, row.lane), []
            while stack and not row.sort_key.startswith(stack[-1][0]):
                stack.pop()
            if row.verdict is not None:
                stack.append((row.sort_key, row.path, row.host + row.path, row.verdict))
                continue
            fitting = [r for r in stack if row.path.startswith(r[1])]
            _, _, rule, verdict = max(fitting, key=lambda r: (len(r[2]), r[2], r[3])) if fitting else (None, None, None, default)
            out.append((row.url_id, row.host, row.path, rule, verdict))
        yield pd.DataFrame(out, columns=["url_id", "host", "path", "rule", "verdict"])


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """One row per row of ``urls``: ``id_col``, host, path, rule, verdict.

    ``rules`` has the string columns host, path (starting with ``/``) and
    verdict; rules with a NULL or an empty host are left out. The longest
    fitting rule wins; of equal rules that differ in their verdict, block
    wins over allow. Without a fitting rule, ``rule`` is NULL and the verdict
    is ``default``. A NULL URL, or one without ``://``, has an empty host and
    path and fits no rule. Repeated rows are judged each.
    """
    # IDs travel as text: pandas would turn integers beside NULLs into floats.
    judged = urls.select(
        F.col(id_col).cast("string").alias("url_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
        F.lit(None).cast("string").alias("verdict"),
    ).withColumn("lane", F.pmod(F.xxhash64("url_id", "host", "path"), F.lit(LANES)).cast("int"))
    kept = rules.where((F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isNotNull())
    known = kept.select(
        F.lit(None).cast("string").alias("url_id"),
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane"),
    )
    both = known.unionByName(judged).withColumn("sort_key", reversed_host(F.col("host")))
    both = both.withColumn("top", F.substring_index("sort_key", ".", 1))
    # A rule sorts before the URLs of its own host.
    lanes = both.repartition("top", "lane").sortWithinPartitions("top", "lane", "sort_key", F.col("verdict").isNull())
    swept = lanes.mapInPandas(
        lambda batches: _sweep(batches, default), "url_id string, host string, path string, rule string, verdict string"
    )
    return swept.select(F.col("url_id").cast(urls.schema[id_col].dataType).alias(id_col), "host", "path", "rule", "verdict")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the standing rules on the URL of every crawled page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules, "page_id", "url")
