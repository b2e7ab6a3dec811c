"""Periodic runs against a search over all stretches and periods."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kissa.llm.word_runs import collapse, find_runs, word_runs


def runs_by_search(words: list, least: int) -> list[tuple[int, int, int]]:
    """All maximal stretches for each period; of equal stretches the one with the least period."""
    found = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found[start, end] = period
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), st.integers(1, 14))
def test_runs_of_few_words(words, least):
    assert word_runs(words, least) == runs_by_search(words, least)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b"]), min_size=1, max_size=7), st.integers(1, 9)), max_size=6))
def test_runs_within_runs(blocks):
    words = [word for block, times in blocks for word in block * times] * 2
    assert word_runs(words, 12) == runs_by_search(words, 12)


def test_one_word_over_and_over():
    assert word_runs([b"no"] * 200_000) == [(0, 200_000, 1)]
    assert collapse([b"no"] * 20, [(0, 20, 1)]) == [b"no"]


def test_documents(spark):
    rows = [(1, "so " + "very nice " * 8 + "indeed"), (2, None), (3, ""), (4, "x y " * 12), (4, "x y " * 12), (5, "a b c " * 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("found", F.lit("replaced"))
    got = sorted((r.doc_id, r.found.n_words, [tuple(x) for x in r.found.runs], r.found.collapsed)
                 for r in find_runs(docs).collect())
    assert got == [(1, 18, [(1, 16, 2)], "so very nice indeed"), (2, 0, [], ""), (3, 0, [], ""),
                   (4, 12, [(0, 12, 1)], "x y"), (4, 12, [(0, 12, 1)], "x y"), (5, 9, [], "a b c a b c a b c")]
    assert find_runs(docs.limit(0)).count() == 0
