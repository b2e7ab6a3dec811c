"""URL filters: host and path rules matched through hashed URL expressions.

A rule names a host suffix and a path prefix, such as ``example.com/en/``. Each
distinct URL is expanded into every host suffix joined with the path prefixes
of the lengths that rules have. Expressions and rules meet in an equi-join on
the first 32 bits of their SHA-256; the full digests confirm a match, and the
longest rule wins (of equals the one with the longer host, then a block rule).

Odd input: a null URL, or one without ``://``, has an empty host and path; no
rule fits it and it gets the default verdict. Repeated URLs are judged once and
every row gets the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kissa.llm.columns import ascii_lower, fresh, quoted

PREFIX_DIGITS = 8  # hexadecimal digits of the short hash


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules from (verdict, host, path) rows."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the deciding rule, else null) and ``verdict``.

    Columns of these names that ``pages`` has already are replaced.
    """
    rules = (rules.where(F.col("verdict").isNotNull())
             .select("verdict", ascii_lower(F.coalesce("host", F.lit(""))).alias("host"),
                     F.coalesce("path", F.lit("")).alias("path")).distinct())
    # At most as many numbers as the longest path of a rule has characters.
    lengths = [r[0] for r in rules.select(F.char_length("path")).distinct().collect()] or [0]
    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    filters = rules.select(
        F.substring(digest(F.col("host"), F.col("path")), 1, PREFIX_DIGITS).alias("short"),
        digest(F.col("host"), F.col("path")).alias("full"),
        F.struct(F.char_length(F.concat("host", "path")).alias("length"), F.char_length("host").alias("host_length"),
                 (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"),
                 "verdict").alias("match"))

    # Two URLs that differ only behind the path are one place.
    places = pages.select(url_host(quoted(url)).alias("host"), url_path(quoted(url)).alias("path")).distinct()
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.char_length("path"))
    expressions = (places.where(F.col("host") != "")
                   .select("host", "path", F.explode(suffixes).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(fitting).alias("n"))
                   .select("host", "path", digest(F.col("suffix"), F.expr("substring(path, 1, n)")).alias("digest"))
                   .withColumn("short_hash", F.substring("digest", 1, PREFIX_DIGITS)))
    best = (expressions.join(filters, (F.col("short_hash") == F.col("short")) & (F.col("digest") == F.col("full")))
            .groupBy("host", "path").agg(F.max("match").alias("match")))

    names = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"} or c == url]
    own_host, own_path, host, path, match = (fresh(pages, n) for n in ("_host", "_path", "_h", "_p", "_match"))
    best = best.select(F.col("host").alias(host), F.col("path").alias(path), F.col("match").alias(match))
    placed = pages.withColumns({own_host: url_host(quoted(url)), own_path: url_path(quoted(url))})
    return (placed.join(best, (quoted(own_host) == quoted(host)) & (quoted(own_path) == quoted(path)), "left")
            .select(*[quoted(n) for n in names], quoted(own_host).alias("host"), quoted(own_path).alias("path"),
                    quoted(match)["rule"].alias("rule"),
                    F.coalesce(quoted(match)["verdict"], F.lit(default)).alias("verdict")))
