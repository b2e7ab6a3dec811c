"""Benchmark decontamination with a distributed positional inverted index.

A *window* is ``window`` consecutive words of a benchmark item, or the whole item
if it has fewer. For each window the two terms that are rarest in the training
documents are looked up in an index of postings (term, document, positions).
Moving each position back by the term's place in the item turns lists of one
phrase into equal offsets, so an intersection of the lists leaves the
documents and offsets where a window can stand. There the words are compared
one by one, which gives exact phrase matches, and with ``slop`` also proximity
matches: all words of a window in any order within ``slop`` words of its place.

Postings are kept for the rare terms only. The filter that selects words while a
text is read has a fixed number of slots, whatever the size of the benchmark; the
joins that follow compare the terms themselves.

Odd input: null and empty texts have no words and match nothing; items without
words are ignored. Repeated rows each get their result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import fresh, portions, quoted
from kissa.session import staged

WINDOW = 13
SLOTS = 1 << 20
RARE = 2  # lists that are intersected for a window

# Every ASCII character but letters and digits separates words.
_SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

MATCHES = "array<struct<item:string,start:int,length:int,near:boolean>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().translate(_SEPARATED).split()


def _slot_filter(terms: DataFrame) -> np.ndarray:
    """A table of SLOTS flags: set where a term of ``terms`` hashes to. At most SLOTS numbers reach the driver."""
    flags = np.zeros(SLOTS, bool)
    slots = terms.select(F.pmod(F.crc32(F.col("term").cast("binary")), F.lit(SLOTS)).cast("int").alias("slot")).distinct()
    flags[slots.toArrow().column(0).to_numpy()] = True
    return flags


def _selected(words: list[bytes], flags: np.ndarray) -> np.ndarray:
    """The positions of words that the filter lets through."""
    return np.flatnonzero(flags[np.fromiter(map(crc32, words), np.int64, len(words)) % SLOTS])


def item_terms(items: DataFrame, id_column: str = "item_id", text: str = "text") -> DataFrame:
    """(``item``, ``id``, ``words``) of each distinct item that has words; ``item`` numbers it by content."""
    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode("utf-8", "replace") for w in words_of(t.as_py())] for t in texts],
                        pa.list_(pa.string()))
    return (items.select(quoted(id_column).alias("id"), split(quoted(text)).alias("words")).where(F.size("words") > 0)
            .withColumn("item", F.xxhash64("id", "words")).dropDuplicates(["item"]))


def term_counts(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """(``term``, ``count``) over all texts, for the terms that the filter lets through."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            found = Counter()
            for text in batch.column(0):
                words = words_of(text.as_py())
                found.update(words[i] for i in _selected(words, flags).tolist())
            yield pa.RecordBatch.from_arrays([pa.array([t.decode("utf-8", "replace") for t in found], pa.string()),
                                              pa.array(list(found.values()), pa.int64())], ["term", "n"])
    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("count"))


def postings(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """(``term``, ``doc``, ``version``, ``positions``) for the terms that the filter lets through."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            rows = []
            for doc, version, text in zip(batch.column(0), batch.column(1), batch.column(2)):
                words, at = words_of(text.as_py()), defaultdict(list)
                for i in _selected(words, flags).tolist():
                    at[words[i]].append(i)
                rows += [(t.decode("utf-8", "replace"), doc.as_py(), version.as_py(), p) for t, p in at.items()]
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                ["term", "doc", "version", "positions"])
    return (docs.select("doc", "version", "text")
            .mapInArrow(post, "term string, doc long, version long, positions array<int>"))


def rare_terms(items: DataFrame, counts: DataFrame, window: int = WINDOW) -> DataFrame:
    """(``item``, ``start``, ``rare``): per window the places and terms of its rarest words, rarest first."""
    size = F.size("words")
    placed = items.select("item", F.greatest(size - window, F.lit(0)).alias("last"),
                          F.posexplode("words").alias("place", "term"))
    known = placed.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return (known.select("item", F.explode(F.sequence(F.greatest(F.col("place") - (window - 1), F.lit(0)),
                                                      F.least("place", "last"))).alias("start"),
                         F.struct("count", "place", "term").alias("word"))
            .groupBy("item", "start")
            .agg(F.slice(F.sort_array(F.collect_list("word")), 1, RARE).alias("rare")))


def _compare(words: list[bytes], candidates: list[dict], window: int, slop: int) -> list[dict]:
    """The phrase and proximity matches of candidate items at their offsets in a text."""
    found = []
    for c in candidates:
        item = [w.encode("utf-8") for w in c["words"]]
        length = min(window, len(item))
        for shift in range(-2 * slop, 2 * slop + 1):
            offset = c["offset"] + shift
            run = 0
            for i in range(max(0, -offset), min(len(item), len(words) - offset) + 1):
                if i < min(len(item), len(words) - offset) and item[i] == words[offset + i]:
                    run += 1
                    continue
                if run >= length:
                    found.append({"item": c["id"], "start": offset + i - run, "length": run, "near": False})
                run = 0
        if slop:
            for s in range(len(item) - length + 1):
                wanted = Counter(item[s:s + length])
                for place in sorted(range(c["offset"] + s - 3 * slop, c["offset"] + s + 3 * slop + 1),
                                    key=lambda at: abs(at - c["offset"] - s)):
                    at = max(0, place - slop)
                    if not wanted - Counter(words[at:max(0, place + length + slop)]):
                        found.append({"item": c["id"], "start": at, "length": length, "near": True})
                        break
    return [dict(t) for t in dict.fromkeys(tuple(f.items()) for f in found)]


def match_benchmark(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                    slop: int = 0, into: str = "benchmark") -> DataFrame:
    """Add the struct ``into``: ``n_words``, ``n_hit`` (words inside phrase matches), ``matches`` and ``items``.

    ``matches`` lists each match's item id, first word, length in words and
    whether it is only a proximity match; ``items`` holds the ids, as text, of
    the items with phrase matches, each once and in order.
    """
    rows = docs.select(quoted(id_column).cast("long").alias("doc"), F.xxhash64(quoted(text)).alias("version"),
                       quoted(text).alias("text"))
    wanted = staged(item_terms(items, item_id, item_text), "benchmark-terms")
    counts = term_counts(rows, _slot_filter(wanted.select(F.explode("words").alias("term"))))
    windows = staged(rare_terms(wanted, counts, window), "benchmark-windows")
    anchors = windows.select("item", F.explode("rare").alias("word")).select(
        "item", F.col("word.place").alias("place"), F.col("word.term").alias("term")).distinct()
    index = postings(rows, _slot_filter(anchors))
    offsets = (index.join(anchors, "term")
               .select("doc", "version", "item", "place", F.explode("positions").alias("position"))
               .withColumn("offset", F.col("position") - F.col("place")))
    if slop:  # words moved in opposite directions are up to 2 * slop apart; they share a range of one of two grids
        offset, half = F.col("offset"), 2 * slop  # the middle of a range stands for it
        offsets = offsets.withColumn("offset", F.explode(F.array(
            (F.floor(offset / (2 * half)) * 2 * half + half).cast("int"), (F.floor((offset + half) / (2 * half)) * 2 * half).cast("int"))))
    places = offsets.groupBy("doc", "version", "item", "offset").agg(F.collect_set("place").alias("places"))
    needed = windows.groupBy("item").agg(F.collect_set(F.transform("rare", lambda r: r["place"])).alias("windows"))
    candidates = (places.join(needed, "item")
                  .where(F.exists("windows", lambda w: F.size(F.array_except(w, "places")) == 0))
                  .join(wanted.select("item", F.col("id").cast("string").alias("id"), "words"), "item")
                  .groupBy("doc", "version")
                  .agg(F.collect_list(F.struct("id", "offset", "words")).alias("candidates")))

    @F.arrow_udf(f"struct<n_words:long,n_hit:long,matches:{MATCHES},items:array<string>>")
    def compare(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for t, c in zip(texts, lists):
            words = words_of(t.as_py())
            matches = _compare(words, c.as_py() or [], window, slop)
            hit = np.zeros(len(words), bool)
            for m in matches:
                if not m["near"]:
                    hit[m["start"]:m["start"] + m["length"]] = True
            out.append({"n_words": len(words), "n_hit": int(hit.sum()), "matches": matches,
                        "items": sorted({m["item"] for m in matches if not m["near"]})})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(pa.struct(
            [("item", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("near", pa.bool_())]))), ("items", pa.list_(pa.string()))]))

    doc, version, found = (fresh([*docs.columns, into], n) for n in ("_doc", "_version", "_candidates"))
    candidates = candidates.select(F.col("doc").alias(doc), F.col("version").alias(version),
                                   F.struct(F.col("candidates").alias("list")).alias(found))
    same = quoted(id_column).cast("long").eqNullSafe(quoted(doc)) & (F.xxhash64(quoted(text)) == quoted(version))
    return (docs.join(candidates, same, "left")
            .withColumn(into, compare(quoted(text), quoted(found)["list"])).drop(doc, version, found))


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of a document's words lies inside phrase matches."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
