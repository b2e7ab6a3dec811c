"""The quality classifier: its measures, its prior and its held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kissa.llm.learned_quality import N_MEASURES, fit_quality, measure_texts, score_quality, text_measures


def made_up_texts(n: int) -> list[tuple]:
    """(id, text, is good): prose, and a quarter of shouted lines with marks."""
    draw, rows = random.Random(5), []
    words = ["tea", "coffee", "with", "milk", "and", "sugar", "the", "morning", "shop"]
    for i in range(n):
        said = " ".join(draw.choices(words, k=draw.randint(5, 80))) + "."
        rows.append((i, said.upper().replace(" ", "!! ") if i % 4 == 0 else said.capitalize(), i % 4 != 0))
    return rows


def test_held_out_texts_are_told_apart(spark):
    texts = measure_texts(spark.createDataFrame(made_up_texts(1200), "doc_id long, text string, good boolean"))
    learn = F.col("doc_id") < 800
    model = fit_quality(texts.where(learn), F.col("good") & (F.col("doc_id") % 3 == 0))
    assert model.prior == pytest.approx(0.75, abs=0.08)
    scored = score_quality(texts.where(~learn), model).select("good", "score").collect()
    assert np.mean([(r.score >= 0.7) == r.good for r in scored]) >= 0.97
    assert min(r.score for r in scored if r.good) > max(r.score for r in scored if not r.good)


def test_odd_texts_and_tables(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, " \n\t"), (None, "x" * 300_000), (5, "é　漢字 😀 \x00")]
    texts = measure_texts(spark.createDataFrame(rows, "doc_id int, text string"))
    assert all(len(r.measures) == N_MEASURES and np.isfinite(r.measures).all() for r in texts.collect())
    for labels in (F.lit(None).cast("boolean"), F.lit(False)):  # nothing is trusted
        assert {r.score for r in score_quality(texts, fit_quality(texts, labels)).collect()} == {0.5}
    model = fit_quality(texts, F.col("doc_id") == 5)
    assert all(0 <= r.score <= 1 for r in score_quality(texts, model).collect())
    assert score_quality(texts.limit(0), fit_quality(texts.limit(0), F.lit(True))).count() == 0


def test_measures():
    assert (text_measures(b"") == text_measures(b"")).all()
    plain, loud = text_measures(b"we went home.\nit rained."), text_measures(b"WE WENT HOME!!!\nWE WENT HOME!!!")
    exclamation = 0  # the first measured mark
    assert plain[exclamation] == 0 and loud[exclamation] == pytest.approx((6 / 31) ** 0.5)
