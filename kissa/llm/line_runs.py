"""Line de-duplication over levelled sorted runs of line hashes.

An index of all lines seen so far is a few *runs*: Parquet folders that hold,
for each line hash, the number of documents with the line and the largest
document id among them, sorted by hash. Each new batch of documents adds a run
of its own at level 0. When a level holds ``fanout`` runs they are merged into
one run of the next level, so an index over n batches has O(log n) runs.

A line is dropped when the runs know it from enough documents and a later
document holds it: a merge anti-join of the batch's lines with the runs leaves
the lines that stay. All steps are DataFrame operations. A line that a large
part of all documents share is one row in each run, because counts combine
before they are shuffled.

Odd input: a null or empty text is one empty line, which is too short to drop.
Lines that repeat within a document count once for it and stay or go together.
Rows that share an id count as documents of their own; those with the same text
get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kissa.llm.columns import ascii_lower, fresh, quoted
from kissa.session import scratch_path

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Per line a 64-bit hash of its trimmed, lower-cased form; null for lines that are too short."""
    keys = F.transform(lines_of(text), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")))
    long = F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, key))
    return F.transform(F.transform(long, ascii_lower), lambda key: F.when(key.isNotNull(), F.xxhash64(key)))


class LineRuns:
    """An index of line hashes in levelled sorted runs under one folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.folder = folder or scratch_path(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add the run of a new batch. lines: ``doc``, ``hash``, a row per document and distinct line."""
        self._write(lines.groupBy("hash").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last_doc")), 0)

    def merged(self) -> DataFrame:
        """All runs as one: a row per hash."""
        runs = [r for level in self.levels for r in level]
        return self._merge(runs)

    def unclaimed(self, lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
        """The lines (``doc``, ``hash``, ...) that no later document of at least ``min_docs`` claims."""
        known = self.merged().where(F.col("docs") >= min_docs)
        return lines.join(known.hint("merge"), (lines["hash"] == known["hash"]) & (lines["doc"] < known["last_doc"]),
                          "left_anti")

    def _merge(self, runs: list[str]) -> DataFrame:
        return (self.spark.read.schema("hash long, docs long, last_doc long").parquet(*runs)
                .groupBy("hash").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc")))

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("hash").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merge(full), level + 1)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_docs: int = MIN_DOCS, batches: int = BATCHES, lines: str = "n_lines",
                        dropped: str = "n_dropped") -> DataFrame:
    """Replace each text by its kept lines and add how many ``lines`` it had and how many were ``dropped``.

    Columns of these two names are replaced. Documents without an id keep all lines and hold none for others.

    A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the one with the largest id. The documents enter
    the index in ``batches`` batches by id hash.
    """
    spark = docs.sparkSession
    # A document's line hashes, written once: indexing and the anti-join read them, not the texts.
    hashes = scratch_path(spark, "line-hashes")
    (docs.where(quoted(id_column).isNotNull() & (F.char_length(quoted(text)) >= min_chars))
     .select(quoted(id_column).cast("long").alias("doc"), F.xxhash64(quoted(text)).alias("version"), line_hashes(quoted(text), min_chars).alias("hashes"))
     .withColumn("batch", F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int"))
     .write.partitionBy("batch").parquet(hashes))
    stored = spark.read.schema("doc long, version long, hashes array<long>, batch int").parquet(hashes)
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(stored.where(F.col("batch") == batch)
                 .select("doc", F.explode(F.array_distinct(F.array_compact("hashes"))).alias("hash")))
    held = (stored.select("doc", "version", F.posexplode("hashes").alias("pos", "hash")).where(F.col("hash").isNotNull()))
    kept = runs.unclaimed(held).groupBy("doc", "version").agg(F.collect_set("pos").alias("kept"))
    long_lines = stored.select("doc", "version", F.filter(F.transform("hashes", lambda h, i: F.when(h.isNotNull(), i)),
                                               lambda i: i.isNotNull()).alias("long"))
    gone = (long_lines.join(kept, ["doc", "version"], "left")
            .select("doc", "version", F.array_sort(F.array_except("long", F.coalesce("kept", F.array().cast("array<int>"))))
                    .alias("gone")).where(F.size("gone") > 0).dropDuplicates(["doc", "version"]))
    return _without(docs, gone, id_column, text, lines, dropped)


def _without(docs: DataFrame, gone: DataFrame, id_column: str, text: str, n_lines: str, n_dropped: str) -> DataFrame:
    """Cut the lines at the positions ``gone`` (sorted, from 0) out of each text."""
    key, version, cut, lines = (fresh(docs, n) for n in ("_doc", "_version", "_gone", "_lines"))
    gone = gone.select(F.col("doc").alias(key), F.col("version").alias(version), F.col("gone").alias(cut))
    same = (quoted(id_column).cast("long") == quoted(key)) & (F.xxhash64(quoted(text)) == quoted(version))
    joined = (docs.join(gone, same, "left")
              .withColumn(cut, F.coalesce(quoted(cut), F.array().cast("array<int>")))
              .withColumn(lines, lines_of(quoted(text))))
    g, rows = quoted(cut), quoted(lines)
    # The runs of lines between two dropped ones, joined again: one pass, however many lines go.
    between = F.zip_with(F.concat(F.array(F.lit(-1)), g), F.concat(g, F.array(F.size(rows))),
                         lambda a, b: F.slice(rows, a + 2, b - a - 1))
    out = joined.withColumns({
        text: F.when(F.size(g) == 0, quoted(text)).otherwise(F.array_join(F.flatten(between), "\n")),
        n_lines: F.size(rows).cast("long"), n_dropped: F.size(g).cast("long")})
    return out.drop(key, version, cut, lines)
