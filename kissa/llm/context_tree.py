"""Language-model scores by context-tree weighting over bytes.

A text is scored as the bytes of its lower-cased words, one space between them and a
line feed at the end. Each byte is coded as eight binary decisions. For every decision
the training texts give a tree of contexts: the 0 to ``DEPTH`` bytes before it. A node counts
the zeros and ones seen in its context (Krichevsky-Trofimov estimate), and the
weighting mixes the estimates of all depths by how well each would have coded the
training texts. Beyond the deepest context seen in training, the deepest known one decides.

Work is split so that nothing grows in one place: tasks reduce texts to counts of
``DEPTH`` + 1 bytes (grams), Spark sums them, and the trees are weighted where their contexts end alike.
The grams of all texts are there too, so each distinct gram is scored once, with every node of its path.
Tasks that score texts hold the scores of the most frequent grams; all others are joined.

Beside it stands a unigram baseline over words. The most frequent words are looked up in the tasks,
a table of fixed length; all others are joined with their counts.

Odd input: a null or empty text is the end mark alone. Rows of one id with different texts are
scored apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import fresh, portions, quoted, whole_groups
from kissa.session import staged

DEPTH = 5
SHARED = 2  # last bytes of a context that place it in a task
FREQUENT = 1 << 17  # words whose counts every task holds
FREQUENT_GRAMS = 1 << 22  # grams whose scores every task holds
SLOT_BITS = 22
END = b"\n"
CHUNK = 1 << 22  # bytes that are counted or scored at once
# log gamma of 0, 1/2, 1, 3/2 ...; the first entry is never read
HALVES = np.array([0.0, *map(lgamma, np.arange(1, 1 << 13) / 2)])


def log_gamma(twice: np.ndarray) -> np.ndarray:
    """log gamma of half of each of these positive integers."""
    out = HALVES[np.minimum(twice, len(HALVES) - 1)]
    large = np.flatnonzero(twice >= len(HALVES))
    out[large] = np.fromiter(map(lgamma, (twice[large] / 2).tolist()), float, len(large))
    return out


def kt_log_chance(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log chance of any sequence with these counts."""
    zeros, ones = 2 * zeros.astype(np.int64), 2 * ones.astype(np.int64)
    return log_gamma(zeros + 1) + log_gamma(ones + 1) - log_gamma(zeros + ones + 2) - log(np.pi)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of about CHUNK bytes each byte with the DEPTH before it, packed in an integer, and its text's number."""
    for number, text in enumerate(texts):
        if len(text) > CHUNK:  # a very long text is cut into parts that overlap by the context
            for at in range(0, len(text), CHUNK):
                head = text[max(0, at - DEPTH):at].rjust(DEPTH, END)
                yield _grams(head + text[at:at + CHUNK]), np.full(min(CHUNK, len(text) - at), number)
    group, size = [], 0
    for number, text in enumerate([*texts, None]):
        if text is None or size + len(text) > CHUNK:
            if group:
                lengths = [len(texts[i]) for i in group]
                grams = _grams(b"".join(END * DEPTH + texts[i] for i in group))
                starts = np.cumsum([0, *(n + DEPTH for n in lengths[:-1])])
                own = np.ones(len(grams), bool)
                for s in starts[1:]:
                    own[s - DEPTH:s] = False  # these would reach from one text into the next
                yield grams[own], np.repeat(group, lengths)
            group, size = [], 0
        if text is not None and len(text) <= CHUNK:
            group.append(number)
            size += len(text)


def _grams(data: bytes) -> np.ndarray:
    a = np.frombuffer(data, np.uint8).astype(np.int64)
    n, out = len(a) - DEPTH, np.zeros(max(0, len(a) - DEPTH), np.int64)
    for i in range(DEPTH + 1):
        out = (out << 8) | a[i:i + n]
    return out


def decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Node and outcome of the eight binary decisions that make each gram's last byte, a row per decision."""
    byte, bits = grams & 255, np.arange(8)[:, None]
    return (1 << bits) | (byte >> (8 - bits)), (byte >> (7 - bits)) & 1


def gram_counts(texts: DataFrame) -> DataFrame:
    """(``gram``, ``n``, ``learned``): how often each byte stands behind each DEPTH bytes.

    ``n`` counts all texts, ``learned`` those where ``training`` is true.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            training = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for grams, number in chunks([b" ".join(words_of(t.as_py())) + END for t in batch.column(0)]):
                key, n = np.unique(grams << 1 | training[number], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])
    return (texts.select("text", "training").mapInArrow(count, "key long, n long")
            .groupBy(F.shiftright("key", 1).alias("gram"))
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("key").bitwiseAND(1)).alias("learned")))


def weigh_levels(context: np.ndarray, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray,
                 deepest: int, last: int) -> tuple[list[dict[str, np.ndarray]], list[np.ndarray]]:
    """The nodes of each level from ``deepest`` up to ``last``, and the last level's rows for the levels above.

    A level has per node the chance of a one, its weight against the nodes below, whether training
    has seen it, and the position of its parent in the next level.
    ``below``: per node the sum of the log weighted chances of its children; unused at DEPTH.
    """
    levels = []
    for depth in range(deepest, last - 1, -1):
        if depth < deepest:
            key, up = np.unique((context & ((1 << 8 * depth) - 1)) << 8 | node, return_inverse=True)
            levels[-1]["up"] = up
            context, node = key >> 8, key & 255
            zeros, ones, below = (np.bincount(up, x, len(key)) for x in (zeros, ones, weighted))
        estimate = kt_log_chance(zeros, ones)
        weighted = estimate if depth == DEPTH else np.logaddexp(estimate, below) - log(2)
        seen = zeros + ones > 0
        share = np.exp(estimate - weighted) * (1 if depth == DEPTH else 0.5) * seen
        levels.append({"one": (ones + 0.5) / (zeros + ones + 1), "share": share, "seen": seen,
                       "up": np.zeros(len(node), np.int64)})
    return levels, [context, node, zeros, ones, below]


def mix_levels(levels: list[dict[str, np.ndarray]], unseen: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the nodes above and at each node of the first level say together.

    The chance of a one as far as it is mixed, the weight left for deeper nodes, and the chance
    at the deepest node seen (``unseen`` if there is none).
    """
    mixed, rest, known = np.zeros(1), np.ones(1), np.full(1, unseen)
    for level in reversed(levels):
        up, one, share = level["up"], level["one"], level["share"]
        mixed, rest, known = (mixed[up] + rest[up] * share * one, rest[up] * (1 - share),
                              np.where(level["seen"], one, known[up]))
    return mixed, rest, known


NODES = "context long, node long, zeros double, ones double, below double"


def gram_scores(grams: DataFrame) -> DataFrame:
    """(``gram``, ``n``, ``value``): log10 of the chance of each gram's last byte behind the others.

    Contexts that share their last SHARED bytes are weighted in one task; what they leave for the
    levels above is at most 256^SHARED rows for each of the 255 decisions, weighted by decision.
    """
    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "recent", 1 << 16):
            gram, n, learned = (table[c].to_numpy() for c in ("gram", "n", "learned"))
            node, one = decisions(gram)
            key, leaf = np.unique((gram >> 8 << 8 | node).ravel(), return_inverse=True)
            zeros, ones = (np.bincount(leaf, (learned * (one == v)).ravel(), len(key)) for v in (0, 1))
            levels, passed = weigh_levels(key >> 8, key & 255, zeros, ones, zeros, DEPTH, SHARED)
            mixed, rest, known = mix_levels(levels, np.nan)
            chance = (mixed + rest * known)[leaf].reshape(one.shape)
            chance = np.where(one == 1, chance, 1 - chance).T.astype(np.float32)
            chances = pa.ListArray.from_arrays(pa.array(np.arange(0, chance.size + 1, 8, dtype=np.int32)),
                                               pa.array(chance.ravel()))
            scored, nodes = [pa.array(gram), pa.array(n), chances], [pa.array(x) for x in passed]
            yield pa.RecordBatch.from_arrays(scored + [pa.nulls(len(gram), t) for t in schema.types[3:]], schema=schema)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(nodes[0]), t) for t in schema.types[:3]] + nodes, schema=schema)

    def upper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            context, node, zeros, ones, below = (table[c].to_numpy() for c in schema.names[3:])
            levels, _ = weigh_levels(context, node, zeros, ones, below, SHARED, 0)
            place = np.unique((context & 255) << 8 | node)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, *mix_levels(levels[1:], 0.5))],
                                             ["place", "mixed", "rest", "known"])

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch.column(0).to_numpy()
            node, one = decisions(gram)
            mixed, rest, known = top.value[:, (gram >> 8 & 255) << 8 | node]
            below = batch.column(2).flatten().to_numpy().reshape(-1, 8).T.astype(float)
            below = np.where(np.isnan(below), np.where(one == 1, known, 1 - known), below)
            chance = np.where(one == 1, mixed, 1 - rest - mixed) + rest * below
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(np.log10(chance).sum(axis=0).astype(np.float32))],
                                             ["gram", "n", "value"])

    schema = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("chances", pa.list_(pa.float32())),
                        ("context", pa.int64()), ("node", pa.int64())]
                       + [(c, pa.float64()) for c in ("zeros", "ones", "below")])
    recent = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHARED) - 1).cast("int")
    nodes = staged(grams.withColumn("recent", recent).repartition("recent").sortWithinPartitions("recent")
                   .mapInArrow(lower, f"gram long, n long, chances array<float>, {NODES}"), "context-tree")
    found = (nodes.where(F.col("node").isNotNull()).repartition("node").sortWithinPartitions("node")
             .mapInArrow(upper, "place long, mixed double, rest double, known double")).toArrow()
    table = np.zeros((3, 1 << 16))
    table[:, found["place"].to_numpy()] = [found[c].to_numpy() for c in ("mixed", "rest", "known")]
    top = grams.sparkSession.sparkContext.broadcast(table)
    return staged(nodes.where(F.col("gram").isNotNull()).select("gram", "n", "chances")
                  .mapInArrow(value, "gram long, n long, value float"), "gram-scores")


class FrequentGrams:
    """Scores of grams, looked up by a hash slot that the most frequent ones hold, or else by search."""

    def __init__(self, gram: np.ndarray, n: np.ndarray, value: np.ndarray):
        order = np.argsort(gram)
        self.gram, self.value = np.append(-1, gram[order]), np.append(np.float32(0), value[order])
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        rising = np.argsort(n[order], kind="stable")
        self.slots[self.slot(gram[order][rising])] = rising + 1

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.int64(0x1E3779B97F4A7C15)) >> np.int64(64 - SLOT_BITS) & ((1 << SLOT_BITS) - 1)

    def __call__(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores, and which of them are known."""
        at = self.slots[self.slot(grams)]
        known = self.gram[at] == grams
        other = np.flatnonzero(~known)
        at[other] = np.minimum(np.searchsorted(self.gram, grams[other]), len(self.gram) - 1)
        known[other] = self.gram[at[other]] == grams[other]
        return self.value[at], known


def split_by_frequency(scores: DataFrame) -> tuple[FrequentGrams, DataFrame]:
    """The most frequent grams, FREQUENT_GRAMS at most, and a table of all others."""
    rank = F.floor(8 * F.log2("n"))
    least, held = 1 << 10, 0
    for r, size in sorted(scores.groupBy(rank.alias("rank")).count().collect(), reverse=True):
        held += size
        if held > FREQUENT_GRAMS:
            break
        least = r
    top = scores.where(rank >= least).toArrow()
    return FrequentGrams(*(top[c].to_numpy() for c in ("gram", "n", "value"))), scores.where(rank < least)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text",
                into: str = "lm") -> DataFrame:
    """Add the struct ``into``, learned from the rows where ``training`` is true.

    n_tokens (words and one end), n_known (those seen in training), train_tokens,
    base_score (log10 chance under smoothed unigram counts) and score (log10
    chance under the context trees).
    """
    spark = docs.sparkSession
    learn = docs.where(training).select(quoted(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 1 << 25):
            found = Counter()
            for t in batch.column(0):
                found.update(words_of(t.as_py()))
                found[END] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()),
                                              pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = staged(learn.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count")),
                    "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow().to_pydict()
    scale = total + 0.1 * (distinct + 1)
    frequent = spark.sparkContext.broadcast(
        {w: float(np.log10((c + 0.1) / scale)) for w, c in zip(top["word"], top["count"])})
    held, other_grams = split_by_frequency(gram_scores(gram_counts(
        docs.select(quoted(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training")))))
    frequent_grams = spark.sparkContext.broadcast(held)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, known = frequent_grams.value, frequent.value
        for batch in portions(batches, "text"):
            split = [words_of(t.as_py()) for t in batch.column(2)]
            scores, others = np.zeros(len(split)), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for grams, number in chunks([b" ".join(w) + END for w in split]):
                value, found = scorer(grams)
                scores += np.bincount(number[found], value[found], len(split))
                others.append((number[~found], grams[~found]))
            number, grams = map(np.concatenate, zip(*others))
            order = np.argsort(number, kind="stable")
            ends = np.searchsorted(number[order], np.arange(len(split) + 1)).astype(np.int32)
            rows = []
            for words in split:
                words.append(END)
                at_hand = [known[w] for w in words if w in known]
                rows.append((len(words), len(at_hand), sum(at_hand), [w for w in words if w not in known]))
            tokens, n, base, rare = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64()), pa.array(n, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(scores), pa.array(rare, pa.list_(pa.binary())),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[order]))],
                ["doc", "version", "n_tokens", "n_known", "base", "score", "rare", "grams"])

    scored = staged(
        docs.select(quoted(id_column).cast("long").alias("doc"), F.xxhash64(quoted(text)).alias("version"),
                    quoted(text).alias("text"))
        .mapInArrow(score, "doc long, version long, n_tokens long, n_known long, base double, score double, "
                           "rare array<binary>, grams array<long>"), "text-scores").dropDuplicates(["doc", "version"])
    words = (scored.select("doc", "version", F.explode("rare").alias("word")).join(counts, "word", "left")
             .select("doc", "version", F.col("count").isNotNull().cast("long").alias("more"),
                     F.log10((F.coalesce("count", F.lit(0)) + 0.1) / F.lit(scale)).alias("rest"),
                     F.lit(0.0).alias("late")))
    grams = (scored.select("doc", "version", F.explode("grams").alias("gram")).join(other_grams, "gram")
             .select("doc", "version", F.lit(0).cast("long").alias("more"), F.lit(0.0).alias("rest"),
                     F.col("value").cast("double").alias("late")))
    joined = (words.unionByName(grams).groupBy(F.col("doc").alias("of"), F.col("version").alias("of_version"))
              .agg(*[F.sum(c).alias(c) for c in ("more", "rest", "late")]))
    key, version = (fresh([*docs.columns, into], n) for n in ("_doc", "_version"))
    result = (scored.drop("rare", "grams")
              .join(joined, F.col("doc").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
              .select(F.col("doc").alias(key), F.col("version").alias(version), F.struct(
                  "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                  F.lit(total).cast("long").alias("train_tokens"),
                  (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
                  (F.col("score") + F.coalesce("late", F.lit(0.0))).alias("score")).alias(into)))
    own = fresh([*docs.columns, into, key, version], "_own")
    same = quoted(id_column).cast("long").eqNullSafe(quoted(key)) & (quoted(own) == quoted(version))
    return docs.withColumn(own, F.xxhash64(quoted(text))).join(result, same, "left").drop(key, version, own)
