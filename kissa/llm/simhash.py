"""SimHash near-duplicates: 64-bit fingerprints compared bit-sliced.

Fingerprints within ``radius`` differing bits are linked; documents connected
by links form a group. Only distinct fingerprints are compared, so any number
of exact copies is one row.

Candidates. The 64 bits are cut into ``radius + 2`` blocks. Two fingerprints in
reach agree in at least two whole blocks, so each fingerprint enters one bucket
for each pair of blocks, and every link is found in some bucket. A bucket of more than
``SLICE`` fingerprints is cut into slices, and each two slices meet in a cell
of their own, so no task holds a whole large bucket.

Comparison. In a cell the fingerprints stand as bit planes: word b of a plane
holds bit b of 64 fingerprints. One fingerprint's distances to 64 others grow
together in carry-save counters, a few bitwise operations per plane, and a block
of 64 is abandoned once all its distances exceed the radius. A cell returns a
spanning forest of its links, at most one row per fingerprint, not its pairs.

Odd input: a text without words has fingerprint zero, linked like any other;
with fewer words than a shingle takes, the whole sequence is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import fresh, quoted, whole_groups
from kissa.plans.identity import components
from kissa.session import staged

SHINGLE = 3
RADIUS = 3
SLICE = 4096
SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)
CHUNK = 1 << 18  # comparisons of one fingerprint with 64 others that are under way together


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit integer: the majority of each bit over all shingle hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE,
                     into: str = "fingerprint") -> DataFrame:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
    return docs.withColumn(into, of(quoted(text)))


class Forest:
    """Connected components of 0..n-1; a component's label is its least member."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.label[a], self.label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (self.label != (up := self.label[self.label])).any():
                self.label = up


def link_cells(cell: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint the index of the least one of its cell that links reach. Rows are sorted by cell."""
    n = len(prints)
    first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    size = np.diff(np.r_[first, n])
    place = np.arange(n) - np.repeat(first, size)  # in the cell
    bit = (place % 64).astype(np.uint64)
    word_row = np.flatnonzero(bit == 0)  # the first fingerprint of each word
    word = np.cumsum(bit == 0) - 1
    planes = np.stack([np.bitwise_or.reduceat(((prints >> np.uint64(b)) & ONE) << bit, word_row) for b in range(64)])
    earlier = (ONE << bit) - ONE  # the slots of a fingerprint's own word that come before it
    forest = Forest(n)
    words_before = place // 64 + 1
    cuts = np.searchsorted(np.cumsum(words_before), np.arange(0, words_before.sum(), CHUNK), side="left")
    for at, end in zip(cuts, [*cuts[1:], n]):
        count = words_before[at:end]
        row = np.repeat(np.arange(at, end), count)
        back = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        against = word[row] - back
        near = _near(planes, prints[row], against, np.where(back == 0, earlier[row], ALL), radius)
        left = np.flatnonzero(near)
        near, row, against = near[left], row[left], word_row[against[left]]
        while len(near):
            low = near & (~near + ONE)
            forest.link(row, against + np.log2(low.astype(np.float64)).astype(np.int64))
            near ^= low
            left = np.flatnonzero(near)
            near, row, against = near[left], row[left], against[left]
    return forest.label


def _near(planes: np.ndarray, prints: np.ndarray, against: np.ndarray, slots: np.ndarray, radius: int) -> np.ndarray:
    """Per comparison the slots (of 64) within the radius."""
    out = np.zeros(len(prints), np.uint64)
    alive = np.arange(len(prints))
    bits = max(1, radius.bit_length())
    ahead = (1 << bits) - 1 - radius  # counters start so that they overflow just beyond the radius
    counters = [np.full(len(prints), ALL if ahead >> i & 1 else 0, np.uint64) for i in range(bits)]
    beyond = ~slots
    for b in range(64):
        carry = planes[b][against] ^ (~((prints >> np.uint64(b)) & ONE) + ONE)
        for i in range(bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        beyond |= carry
        if b % 8 == 7:
            on = np.flatnonzero(beyond != ALL)
            if not len(on):
                return out
            if len(on) < 0.8 * len(alive):
                alive, prints, against, beyond = alive[on], prints[on], against[on], beyond[on]
                counters = [c[on] for c in counters]
    out[alive] = ~beyond
    return out


def block_masks(radius: int) -> list[int]:
    """One mask for each pair of blocks, as signed 64-bit integers."""
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(blocks, 2)]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``u``, ``v``) that connect whatever the radius connects. prints: distinct ``fingerprint`` values."""
    masks = [F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
             for i, m in enumerate(block_masks(radius))]
    rows = staged(prints.select("fingerprint", F.explode(F.array(*masks)).alias("key"))
                  .select(F.xxhash64("key.band", "key.bits").alias("bucket"), "fingerprint"), "simhash-buckets")
    slices = (rows.groupBy("bucket").count().where("count > 1")
              .select("bucket", F.ceil(F.col("count") / SLICE).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("slices")).cast("int")
    cells = (rows.join(slices, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cell, prints = table["cell"].to_numpy(), table["fingerprint"].to_numpy()
            to = link_cells(cell, prints.view(np.uint64), radius)
            moved = np.flatnonzero(to != np.arange(len(to)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[to[moved]])], ["u", "v"])

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, "u long, v long").distinct())


def _grouped(docs: DataFrame, id_column: str, text: str, shingle: int, radius: int) -> DataFrame:
    """(``doc``, ``version``, ``fingerprint``, ``component``, ``component_id``): a row per document.

    version: a hash of the text. component: a fingerprint that stands for the whole group.
    """
    rows = docs.select(quoted(id_column).alias("doc"), F.xxhash64(quoted(text)).alias("version"), quoted(text).alias("text"))
    stored = staged(with_fingerprint(rows, "text", shingle).select("doc", "version", "fingerprint"), "fingerprints")
    least = stored.groupBy("fingerprint").agg(F.min("doc").alias("least"))
    groups = components(staged(fingerprint_links(least.select("fingerprint"), radius), "fingerprint-links"))
    labelled = (least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    first = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    return stored.join(labelled.select("fingerprint", "component").join(first, "component"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                          radius: int = RADIUS) -> DataFrame:
    """(id, ``fingerprint``, ``component_id``): a row per document, with the least id that links reach."""
    return _grouped(docs, id_column, text, shingle, radius).select(F.col("doc").alias(id_column), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                     radius: int = RADIUS) -> DataFrame:
    """One document of each group: that with the least id. A document without an id stays where no other has one.

    Of rows that repeat both id and text, one stays.
    """
    rows = _grouped(docs, id_column, text, shingle, radius).groupBy("component", "doc", "version").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("doc").isNull().alias("nameless"), "doc", "version", "rows")).alias("first")
    own, version, times = (fresh(docs, name) for name in ("_own", "_version", "_times"))
    kept = staged(rows.groupBy("component").agg(first).select(
        F.col("first.doc").alias(own), F.col("first.version").alias(version), F.col("first.rows").alias(times)), "kept-documents")
    same = quoted(id_column).eqNullSafe(F.col(own)) & (F.xxhash64(quoted(text)) == F.col(version))
    repeated = docs.join(kept.where(F.col(times) > 1), same).dropDuplicates([own, version]).select(*map(quoted, docs.columns))
    return docs.join(kept.where(F.col(times) == 1), same, "left_semi").unionByName(repeated)
