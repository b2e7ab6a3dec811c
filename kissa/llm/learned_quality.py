"""A quality classifier learned from trusted texts and unlabelled ones, without trusted bad examples.

Each text is measured once: shares of its characters, words and lines. A logistic model
of the measures is then fitted to positives P (trusted texts) and to unlabelled texts U, of
which a share ``prior`` is positive as well. With l for the logistic loss, its risk is

    prior * E_P[l(good)]  +  max(0, E_U[l(bad)] - prior * E_P[l(bad)])

The second part estimates the loss on bad texts alone and can't really be negative: a step
that makes it so has started to fit noise. It is halved until it no longer does, and is the last. The prior
is estimated too: where a ranking by a first fit puts hardly any bad text, U has just
``prior`` times P's share of texts.

Every pass sums gradient and curvature over all rows inside Spark's tasks, so training covers
the whole corpus, and the driver gets a few thousand numbers however large that is.

Odd input: a null text is measured like an empty one. Without positives or unlabelled texts
nothing can be learned, and every text scores the prior of a half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import quoted
from kissa.session import staged

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KINDS = [range(65, 91), range(97, 123), range(48, 58), (32, 9), (10,), range(128, 256)]  # A-Z, a-z, 0-9, blank, line end, other
N_MEASURES = len(PUNCTUATION) + len(_KINDS) + 8
RIDGE = 1e-2
BINS = 2000

_KIND_OF = np.zeros((256, len(PUNCTUATION) + len(_KINDS)))
for _i, _codes in enumerate([*((c,) for c in PUNCTUATION), *_KINDS]):
    _KIND_OF[list(_codes), _i] = 1


def text_measures(text: bytes) -> np.ndarray:
    """Shares from 0 to 1, as square roots so that rare things count, and logarithms of sizes."""
    codes, words, lines = np.frombuffer(text, np.uint8), text.split(), text.split(b"\n")
    n, n_words = max(len(codes), 1), max(len(words), 1)
    twice = codes[1:][codes[1:] == codes[:-1]]
    shares = [*(np.bincount(codes, minlength=256) @ _KIND_OF / n),
              np.count_nonzero((twice > 32) & (twice < 65)) / n,  # marks and digits doubled
              len(set(words)) / n_words, len(set(lines)) / len(lines),
              sum(map(bytes.isupper, words)) / n_words, sum(map(bytes.isalpha, words)) / n_words]
    return np.concatenate([np.sqrt(shares), np.log1p([len(words), len(codes) / n_words, len(codes) / len(lines)])])


def measure_texts(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add the array ``into`` of a text's measures."""
    @F.arrow_udf("array<float>")
    def measures(texts: pa.Array) -> pa.Array:
        found = [text_measures((value.as_py() or "").encode()) for value in texts]
        flat = np.concatenate(found).astype(np.float32) if found else np.array([], np.float32)
        return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, N_MEASURES, dtype=np.int32), flat)

    return docs.withColumn(into, measures(quoted(text)))


class QualityModel(NamedTuple):
    """Weights of the measures, the last for the constant, and the share of good texts they were fitted with."""

    weights: np.ndarray
    prior: float


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Measures and a constant, a row for each text."""
    values = batch[column].flatten().to_numpy().reshape(len(batch), N_MEASURES)
    return np.column_stack([values.astype(np.float64), np.ones(len(batch))])


def _total(rows: DataFrame, of_batch: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``of_batch`` makes of measures and positive flags."""
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of_batch(_matrix(b, "measures"), b["positive"].to_numpy(zero_copy_only=False))
                     for b in batches if len(b)), np.zeros(1))
        if len(total) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "part"])

    parts = rows.mapInArrow(sums, "at int, part double").groupBy("at").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in sorted(parts.collect())])


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))


def _moments(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Sums over unlabelled texts, over positives, and of squares over unlabelled ones."""
    return np.concatenate([x[~positive].sum(0), x[positive].sum(0), (x[~positive] ** 2).sum(0)])


def _fit(rows: DataFrame, prior: float, scale: np.ndarray, sizes: tuple[float, float], passes: int = 25) -> np.ndarray:
    """Newton steps on the risk, halved where it rises or the bad texts' part turns negative; then the latter ends them."""
    n_positive, n_unlabelled = sizes

    def curve(weights: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Risk, its part on bad texts, gradient and curvature."""
        def sums(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
            scores, share = x @ weights, np.where(positive, prior / n_positive, 1 / n_unlabelled)
            good, bad = share * np.logaddexp(0, -scores), share * np.logaddexp(0, scores)
            chance, free = _chance(scores), ~positive
            slope = np.where(positive, -share, share * chance) @ x  # l(good) - l(bad) is the negated score
            bend = (x[free] * (share * chance * (1 - chance))[free, None]).T @ x[free]
            return np.concatenate([[good[positive].sum(), bad[free].sum() - bad[positive].sum()], slope, bend.ravel()])

        total = _total(rows, sums)
        ridge = RIDGE * scale ** 2
        ridge[-1] = 0
        n = len(weights)
        return (total[0] + max(0.0, total[1]) + ridge @ weights ** 2 / 2, total[1], total[2:n + 2] + ridge * weights,
                total[n + 2:].reshape(n, n) + np.diag(ridge + 1e-9))

    at, noisy = np.zeros(len(scale)), False
    here = curve(at)
    step = -np.linalg.solve(here[3], here[2])
    for _ in range(passes):
        there = curve(at + step)
        if there[1] < 0 or there[0] > here[0]:
            noisy |= there[1] < 0
            step = step / 2
            continue
        gain, here, at = here[0] - there[0], there, at + step
        if noisy or gain < 1e-5:
            break
        step = -np.linalg.solve(here[3], here[2])
    return at


def estimate_prior(rows: DataFrame, weights: np.ndarray, sizes: tuple[float, float]) -> float:
    """The share of good texts among unlabelled ones, from the best-ranked texts of both kinds.

    Where only good texts rank, the two shares of texts ranked so high are as ``prior`` to 1.
    The cut is where that ratio, with its margin of error, is least.
    """
    def counts(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
        place = (_chance(x @ weights / 4) * (BINS - 1)).astype(int)
        return np.bincount(place + BINS * positive, minlength=2 * BINS).astype(float)

    unlabelled, positive = (np.cumsum(c[::-1]) / n for c, n in zip(_total(rows, counts).reshape(2, BINS), reversed(sizes)))
    error = sum(np.sqrt(np.log(40) / (2 * n)) for n in sizes)
    cut = int(np.argmin((unlabelled + error) / np.maximum(positive, 1e-12)))
    return float(np.clip(unlabelled[cut] / max(positive[cut], 1e-12), 0.01, 0.99))


def fit_quality(texts: DataFrame, positive: Column, measures: str = "measures", prior: float | None = None) -> QualityModel:
    """Learn from measured texts: those where ``positive`` is true are trusted, and all of them are unlabelled examples.

    prior: share of good texts, where it is known; estimated otherwise.
    """
    trusted = F.coalesce(positive, F.lit(False))
    # Every text is an unlabelled example; a trusted one is a positive besides.
    rows = texts.select(quoted(measures).alias("measures"), F.explode(
        F.when(trusted, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("positive"))
    rows = staged(rows, "text-measures")
    sums = _total(rows, _moments)
    free, good, squares = (sums if len(sums) else np.zeros(3 * N_MEASURES + 3)).reshape(3, N_MEASURES + 1)
    sizes = good[-1], free[-1]  # the constant's sums count the texts
    if not good[-1]:
        return QualityModel(np.zeros(N_MEASURES + 1), 0.5)
    scale = np.sqrt(np.maximum(squares / free[-1] - (free / free[-1]) ** 2, 1e-6))  # penalties don't depend on units
    if prior is None:
        prior = estimate_prior(rows, _fit(rows, 0.5, scale, sizes), sizes)
    return QualityModel(_fit(rows, prior, scale, sizes), prior)


def score_quality(texts: DataFrame, model: QualityModel, measures: str = "measures", into: str = "score") -> DataFrame:
    """Add ``into``: the chance, from 0 to 1, that a measured text is good."""
    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(_chance(_matrix(pa.RecordBatch.from_arrays([values], ["m"]), "m") @ model.weights))

    return texts.withColumn(into, score(quoted(measures)))
