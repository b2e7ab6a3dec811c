"""Periodic runs: stretches of words that repeat with a fixed distance, as stuck generators and menus write them.

A run has the least period q at which each of its words equals the word q places before,
is at least ``least`` words and two periods long, and cannot be extended. Runs are found
while reading: each word looks up its earlier occurrences, and every distance (lag) that
matched at the word before grows by one. A lag that stops matching ends its run there.

A run of ``least`` words matches over at least half of them, so an occurrence counts only
where that many words agree. Ordinary prose then has hardly any, however often its words
recur. Lags that are multiples of a matching lag, within its stretch, begin and end with it
and are passed over, so that one word repeated a million times costs no more than prose.

Odd input: a null text has no words and no runs.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import quoted

RUNS = pa.struct([("n_words", pa.int64()),
                  ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                  ("collapsed", pa.string())])
_RUNS_TYPE = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, equal exactly where the pairs are."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def stretch_names(words: list[bytes], size: int) -> np.ndarray:
    """A number for each ``size`` consecutive words, equal exactly where all of them are."""
    last = {word: i for i, word in enumerate(words)}
    names, width = np.fromiter(map(last.__getitem__, words), np.int64, len(words)), 1
    while width < size:
        step = min(width, size - width)  # two overlapping stretches name one that is longer by a step
        names, width = _pairs(names[:-step], names[step:]), width + step
    return names


def word_runs(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    size = (least + 1) // 2
    if len(words) < least:
        return []
    names = stretch_names(words, size)
    if size > 1 and int(names.max()) + 1 == len(names):  # no stretch twice
        return []
    names = names.tolist()
    earlier: dict[int, list[int]] = defaultdict(list)
    periods: dict[tuple[int, int], int] = {}
    active: dict[int, int] = {}  # lag -> where its stretch starts

    def close(lag: int, start: int, end: int) -> None:
        if end - start >= max(least, 2 * lag):
            periods[start, end - start] = min(lag, periods.get((start, end - start), lag))

    for at, name in enumerate(names):
        places, going = earlier[name], {}
        k = len(places) - 1
        while k >= 0:
            place = places[k]
            lag = at - place
            start = active.get(lag)
            if start is None and place and names[at - 1] == names[place - 1]:
                k -= 1  # passed over before, as a multiple
                continue
            going[lag] = start = place if start is None else start
            multiples = (at - start) // lag
            k -= multiples if k + 1 >= multiples and places[k + 1 - multiples] == at - multiples * lag else 1
        end = at + size - 1  # the word that the stretches here have and the ones before had not
        for lag, start in active.items():
            if lag not in going and words[end] != words[end - lag]:
                close(lag, start, end)
        places.append(at)
        active = going
    for lag, start in active.items():
        close(lag, start, len(words))
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run repeats: of each run its first period stays."""
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    kept = np.cumsum(drop[:-1]) == 0
    return [word for word, keep in zip(words, kept.tolist()) if keep]


def find_runs(docs: DataFrame, text: str = "text", least: int = 12, into: str = "found") -> DataFrame:
    """Add the struct ``into``: ``n_words``, ``runs`` (start, length, period; words count from 0) and ``collapsed``.

    collapsed: the words that are left, one space between them, once each run keeps its first period only.
    A column named ``into`` is replaced.
    """
    @F.arrow_udf(_RUNS_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            words = (value.as_py() or "").encode().split()  # of bytes: splits at ASCII white space only
            runs = word_runs(words, least)
            found.append({"n_words": len(words), "collapsed": b" ".join(collapse(words, runs) if runs else words).decode(),
                          "runs": [{"start": s, "length": n, "period": p} for s, n, p in runs]})
        return pa.array(found, RUNS)

    return docs.withColumn(into, search(quoted(text)))
