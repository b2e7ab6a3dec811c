"""Removal of passages that earlier documents hold already, byte for byte.

A byte goes if a string of ``SIZE`` bytes covers it that also stands in a document with a
smaller id. Three steps find these strings without sorting every suffix of the corpus:

1. *Anchors.* In each run of SIZE bytes the 16-byte string with the least hash is its anchor.
   Equal runs have equal anchors, so only anchors found in two documents go on.
2. *Repeats.* The bytes around an anchor, as far as runs with this anchor reach, are its
   surroundings. Equal surroundings are one row, whatever the number of copies. All different ones
   of an anchor get an enhanced suffix array: sorted suffixes with their common prefix
   lengths. A scan with a stack visits the tree of common-prefix intervals, and each interval
   whose occurrences differ in the byte before them is a maximal repeat, with all its occurrences.
   An anchor with too many different surroundings for one task has their runs looked up by hash.
3. *Removal.* Where a smaller id holds the same surroundings, all of them go; else what
   a repeat shares with a smaller id.

Odd input: a null text has no bytes; texts shorter than SIZE stay. Rows of one id never
remove each other. Rows without an id come neither before nor after others and stay whole. Ids are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import fresh, portions, quoted, whole_groups
from kissa.session import discard, staged

SIZE = 50
ANCHOR = 16
CHUNK = 1 << 20  # bytes of surroundings whose suffixes are sorted together, at least
CROWD = 1 << 15  # surroundings of one anchor that a task sorts at most

SPANS = "array<struct<start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _words(text: bytes) -> np.ndarray:
    """The eight bytes from each position on, as a number."""
    return np.ndarray(max(0, len(text) - 7), "<u8", text, strides=(1,))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash (48 bits) and position of each anchor of a text."""
    if len(text) < SIZE:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words = _words(text)  # ANCHOR bytes are two of them
    h = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # The least hash of each run, leftmost among equals: the position stands behind the upper bits.
    least, step, runs = (h & np.uint64(0xFFFFFFFF80000000)) | np.arange(len(h), dtype=np.uint64), 1, SIZE - ANCHOR + 1
    while 2 * step <= runs:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if runs > step:
        least = np.minimum(least[:step - runs], least[runs - step:])
    at = (least & np.uint64(0x7FFFFFFF)).astype(np.int64)
    at = at[np.r_[True, at[1:] != at[:-1]]]
    return (h[at] >> np.uint64(16)).astype(np.int64), at


def surroundings(text: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and key of what runs with the anchors at these positions cover.

    The key is a hash of the bytes and of the anchor's place in them.
    """
    start = np.maximum(at - (SIZE - ANCHOR), 0)
    size = np.minimum(at + SIZE, len(text)) - start
    words = _words(text)
    key = (size << 8 | (at - start)).astype(np.uint64)
    for i in range(0, 2 * SIZE - ANCHOR, 8):
        key = (key ^ words[start + np.minimum(i, size - 8)]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return start, size, (key * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def maximal_repeats(pieces: list[bytes], least: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Each string of at least ``least`` bytes that repeats and that no longer string repeats as often.

    Returns the sorted suffixes, as starts in the joined pieces, and a row (length, first, end) per repeat: it
    stands at the starts from first up to end. Strings do not cross pieces.
    """
    data = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    fit = np.maximum(sizes - least + 1, 0)
    start = np.repeat(begins, fit) + np.arange(fit.sum()) - np.repeat(np.cumsum(fit) - fit, fit)
    piece = np.repeat(np.arange(len(pieces)), fit)
    if not len(start):
        return start, np.empty((0, 3), np.int64)
    # Suffixes whose first bytes stand alone can't repeat; a hash sets them aside before the sort.
    word, step = data.astype(np.uint64), 1
    while step < 8:
        word, step = (word[:-step] << np.uint64(8 * step)) | word[step:], 2 * step
    head = np.zeros(len(start), np.uint64)
    for i in [*range(0, least - 7, 8), least - 8]:
        head = (head ^ word[start + i]) * np.uint64(0x9E3779B97F4A7C15)
        head ^= head >> np.uint64(29)
    _, back, count = np.unique(head, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[back] > 1)
    start, piece = start[again], piece[again]
    if not len(start):
        return start, np.empty((0, 3), np.int64)
    room = begins[piece] + sizes[piece] - start
    width = int(room.max())
    suffix = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(width, np.uint8)], width)[start]
    suffix *= np.arange(width) < room[:, None]
    order = np.argsort(suffix.view(f"S{width}").ravel(), kind="stable")
    start, room, suffix = start[order], room[order], suffix[order]
    differs = suffix[1:] != suffix[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(room[1:], room[:-1]))
    # The byte before each suffix; at a piece's start nothing is known, which counts as different.
    before = np.where(np.isin(start, begins), -1 - np.arange(len(start)), data[start - 1].astype(np.int64))
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])].tolist()
    common = np.r_[np.where(common < least, 0, common), 0]
    turns = np.flatnonzero(np.diff(common, prepend=0))  # in between, no interval opens or closes
    stack, found = [(0, 0)], []  # (common prefix, first suffix) of the intervals that are open
    for i, prefix in zip(turns.tolist(), common[turns].tolist()):
        first = i
        while stack[-1][0] > prefix:
            length, first = stack.pop()
            if changes[i] > changes[first]:
                found.append((length, first, i + 1))
        if stack[-1][0] < prefix:
            stack.append((prefix, first))
    return start, np.array(found, np.int64).reshape(-1, 3)


def shared_spans(pieces: list[bytes], holders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, end) of the stretches that repeats share with a piece of a smaller holder."""
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    starts, repeats = maximal_repeats(pieces)
    length, first, end = repeats.T
    # All occurrences of all repeats: an interval is at most 2 * SIZE - ANCHOR deep in others.
    count = end - first
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
    start, length = starts[at], np.repeat(length, count)
    holder = np.repeat(holders, sizes)[start]
    least = np.minimum.reduceat(holder, np.cumsum(count) - count) if len(count) else holder
    later = holder > np.repeat(least, count)
    total = int(sizes.sum()) + 1
    change = np.bincount(start[later], minlength=total) - np.bincount((start + length)[later], minlength=total)
    covered = np.cumsum(change[:-1]) > 0
    # A stretch begins and ends within its piece.
    opens = covered & ~np.r_[False, covered[:-1]]
    opens[begins] = covered[begins]
    closes = covered & ~np.r_[covered[1:], False]
    closes[begins + sizes - 1] = covered[begins + sizes - 1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    piece = np.searchsorted(begins, opens, side="right") - 1
    return piece, opens - begins[piece], closes - begins[piece]


def spans_of(covered: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[0, covered.astype(np.int8), 0]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _shared_anchors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anchors that another text has too, per document with a text of its own; and the documents that are whole copies.

    Every string of a copy stands in the document that has the text first, so copies need no anchors.
    """
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(anchors((t.as_py() or "").encode("utf-8", "replace"))[0]) for t in texts],
                        pa.list_(pa.int64()))

    hashed = staged(rows.select("doc", "version", hashes("text").alias("anchors")), "anchor-hashes")
    first = hashed.groupBy("version").agg(F.min("doc").alias("doc"))
    copies = staged(hashed.select("doc", "version").join(first, ["doc", "version"], "left_anti"), "whole-copies")
    found = hashed.join(first, ["doc", "version"], "left_semi").select("doc", F.explode("anchors").alias("anchor"))
    # Counting first keeps the rows of a very common anchor out of a single task.
    shared = staged(found.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                    .where("first < last").select("anchor"), "shared-anchors")
    kept = staged(found.join(shared, "anchor").groupBy("doc").agg(F.collect_list("anchor").alias("anchors")), "anchors-by-document")
    discard(hashed, shared)
    return kept, copies


def _lists(counts: np.ndarray | list[int], **fields: np.ndarray | pa.Array) -> pa.Array:
    """Lists of structs of these lengths, filled in order."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()),
                                    pa.StructArray.from_arrays([pa.array(f) for f in fields.values()], list(fields)))


def _cut(rows: DataFrame) -> DataFrame:
    """Per text the places of its shared anchors with the key of their surroundings, and the surroundings.

    Those stand once for each key and batch, with the least and the greatest id that has them there.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 1 << 25):
            texts = [t.as_py().encode("utf-8", "replace") for t in batch["text"]]
            columns = []
            for text, shared in zip(texts, batch["anchors"]):
                found, at = anchors(text)
                own = np.isin(found, shared.values.to_numpy())
                columns.append((found[own], *surroundings(text, at[own])))
            counts = [len(c[0]) for c in columns]
            anchor, start, size, key = map(np.concatenate, zip(*columns))
            row = np.repeat(np.arange(len(texts)), counts)
            # Each key's surroundings stand in the row that has them first.
            _, place, back = np.unique(key, return_index=True, return_inverse=True)
            doc = batch["doc"].to_numpy()
            first, last = np.full(len(place), doc.max()), np.full(len(place), doc.min())
            np.minimum.at(first, back, doc[row])
            np.maximum.at(last, back, doc[row])
            order = np.argsort(place)
            place, first, last = place[order], first[order], last[order]
            around = [texts[r][s:s + n] for r, s, n in zip(row[place].tolist(), start[place].tolist(), size[place].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch["doc"], batch["version"],
                _lists(counts, start=start.astype(np.int32), size=size.astype(np.int32), key=key),
                _lists(np.bincount(row[place], minlength=len(texts)), key=key[place], anchor=anchor[place],
                       first=first, last=last, around=pa.array(around, pa.binary()))],
                ["doc", "version", "places", "new"])
    return rows.mapInArrow(cut, "doc long, version long, places array<struct<start:int,size:int,key:long>>, "
                                "new array<struct<key:long,anchor:long,first:long,last:long,around:binary>>")


def _verdicts(pieces: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(``key``, ``first``, ``spans``): the least id that has the surroundings, and what it has to give up of them.

    Surroundings that a single id has and keeps are left out.
    """
    crowded = staged(pieces.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded-anchors")
    return (_scanned(pieces.join(crowded, "anchor", "left_anti"))
            .unionByName(_compared_by_run(pieces.join(crowded, "anchor", "left_semi"))))


def _compared_by_run(pieces: DataFrame) -> DataFrame:
    """Verdicts on the surroundings of very common anchors: each run of SIZE bytes is looked up by its hash.

    These surroundings are too many for one task's suffix array. Each different one is compared once.
    """
    own = staged(pieces.groupBy("key").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                           F.any_value("around").alias("around")), "crowded-surroundings")
    runs = (own.select("key", "first", "around",
                       F.explode(F.sequence(F.lit(0), F.octet_length("around") - SIZE)).alias("start"))
            .select("key", "first", "start", F.xxhash64(F.expr(f"substring(around, start + 1, {SIZE})")).alias("run")))
    least = runs.groupBy("run").agg(F.min("first").alias("least"))
    spans = (runs.join(least, "run").where(F.col("first") > F.col("least")).groupBy("key")
             .agg(F.collect_list(F.struct("start", (F.col("start") + SIZE).alias("end"))).alias("spans")))
    return (own.join(spans, "key", "left").where(F.col("spans").isNotNull() | (F.col("first") < F.col("last")))
            .select("key", "first", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def _scanned(pieces: DataFrame) -> DataFrame:
    """Verdicts by the suffix array of each anchor's surroundings."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", CHUNK // SIZE):
            key, anchor = table["key"].to_numpy(), table["anchor"].to_numpy()
            own = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (anchor[1:] != anchor[:-1])])
            first = np.minimum.reduceat(table["first"].to_numpy(), own)
            last = np.maximum.reduceat(table["last"].to_numpy(), own)
            key, anchor, around = key[own], anchor[own], table["around"].take(own)
            begins = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            size = np.diff(np.r_[begins, len(anchor)])
            # Only surroundings that share an anchor with different ones can repeat in part.
            several = np.flatnonzero(np.repeat(size, size) > 1)
            piece, start, end = np.empty((3, 0), np.int64)
            if len(several):
                piece, start, end = shared_spans(around.take(several).to_pylist(), first[several])
                piece = several[piece]
            counts = np.bincount(piece.astype(np.int64), minlength=len(own))
            told = (counts > 0) | (first < last)  # the others give nothing up and have no copies
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[told]), pa.array(first[told]),
                 _lists(counts[told], start=start.astype(np.int32), end=end.astype(np.int32))], ["key", "first", "spans"])
    return (pieces.repartition(F.hash("anchor")).sortWithinPartitions("anchor", "key")
            .mapInArrow(scan, f"key long, first long, spans {SPANS}"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", into: str = "kept",
                   crowd: int = CROWD) -> DataFrame:
    """Add the struct ``into``: ``n_bytes``, the removed ``spans`` (start and end in bytes) and the ``bytes`` left.

    crowd: an anchor with more surroundings than this is compared run by run across tasks, with the same result.
    """
    rows = docs.select(quoted(id_column).cast("long").alias("doc"), F.xxhash64(quoted(text)).alias("version"),
                       quoted(text).alias("text")).where(F.col("doc").isNotNull() & (F.octet_length("text") >= SIZE))
    shared, copies = _shared_anchors(rows)
    single = rows.join(shared, "doc").join(copies, ["doc", "version"], "left_anti")
    cut = staged(_cut(single.select("doc", "version", "text", "anchors")), "repeat-places")
    discard(shared)
    places = cut.select("doc", "version", F.explode("places").alias("place")).select("doc", "version", "place.*")
    verdict = staged(_verdicts(cut.select(F.explode("new").alias("new")).select("new.*"), crowd), "repeat-verdicts")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    gone = (places.join(verdict, "key")
            .select("doc", "version", "start", F.when(F.col("doc") > F.col("first"), whole)
                    .otherwise(F.col("spans")).alias("spans"))
            .where(F.size("spans") > 0)
            .select("doc", "version", F.transform("spans", lambda s: F.struct(
                (F.col("start") + s["start"]).alias("start"), (F.col("start") + s["end"]).alias("end"))).alias("spans"))
            .groupBy("doc", "version").agg(F.flatten(F.collect_list("spans")).alias("spans")))

    @F.arrow_udf(f"struct<n_bytes:long,spans:{SPANS},bytes:binary>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, s in zip(texts, spans):
            if not t.is_valid:
                out.append(None)
                continue
            data, s = t.as_py().encode("utf-8", "replace"), s.values
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, s.field("start").to_numpy(), 1)
            np.add.at(change, s.field("end").to_numpy(), -1)
            covered = np.cumsum(change[:-1]) > 0
            out.append({"n_bytes": len(data), "spans": [{"start": a, "end": b} for a, b in spans_of(covered)],
                        "bytes": np.frombuffer(data, np.uint8)[~covered].tobytes()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("spans", _SPANS), ("bytes", pa.binary())]))

    key, version, cuts = (fresh([*docs.columns, into], n) for n in ("_doc", "_version", "_spans"))
    copied = rows.join(copies, ["doc", "version"], "left_semi").select("doc", "version", F.array(F.struct(
        F.lit(0).alias("start"), F.octet_length("text").alias("end"))).alias("spans")).distinct()
    spans = staged(gone.unionByName(copied), "repeat-spans")
    discard(cut, verdict, copies)
    gone = spans.select(F.col("doc").alias(key), F.col("version").alias(version), F.struct("spans").alias(cuts))
    same = (quoted(id_column).cast("long") == quoted(key)) & (F.xxhash64(quoted(text)) == quoted(version))
    # Only texts that lose something are cut; the others stay where they are.
    changed = without(F.when(quoted(cuts).isNotNull(), quoted(text)), quoted(cuts)["spans"])
    data = F.coalesce(quoted(text), F.lit("")).cast("binary")
    unchanged = F.struct(F.octet_length(data).cast("long").alias("n_bytes"), F.array().cast(SPANS).alias("spans"), data.alias("bytes"))
    return docs.join(gone, same, "left").withColumn(into, F.coalesce(changed, unchanged)).drop(key, version, cuts)
