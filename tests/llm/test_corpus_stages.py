"""The stages of the corpus pipeline on rows with odd values and further columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

STORY = ("The baker was up before the sun, and by the time that it rose there was bread in every window of the street. "
         "People came for it with their children, who would not wait until they were home. She had to laugh about that. "
         "In the evening she swept the floor, closed the shutters and counted what was left, which was never much at all.")
LINE = "This line stands at the end of each and every one of these made-up documents."
ITEM = "Which of the four seasons has the shortest days and the longest nights of a year in the north"


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    rows = [(i, f"{STORY.replace('baker', who)}\nNumber {i}: {' '.join(f'{who}{i}x{k}' for k in range(60))}.\n{LINE}", 7, "kept")
            for i, who in enumerate(["miller", "smith", "tailor", "gardener", "doctor", "weaver"])]
    rows += [(20, rows[0][1], 7, "copy"), (None, rows[1][1], 7, "copy"), (21, STORY.upper() + " THE END OF IT ALL", 7, "loud"),
             (22, None, 7, "null"), (23, "", 7, "empty"), (24, "$$$ " * 80, 7, "junk"), (None, STORY + " " + ITEM, 7, "leak")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, n_lines int, _kept string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_columns_and_clean_documents(spark, documents):
    docs = spark.read.parquet(f"{documents}/documents.parquet")
    good, lines, single, clean, _ = [stage for _, stage in corpus_pipeline.STAGES]
    kept = lambda df: sorted(r._kept for r in df.collect())
    after = good(spark, docs, documents)
    assert kept(after) == sorted(["kept"] * 6 + ["copy"] * 2 + ["loud", "leak"])
    cut = lines(spark, docs, documents)
    assert cut.columns == docs.columns and {r.n_lines for r in cut.collect()} == {7}
    assert sorted(r.doc_id for r in cut.where(F.col("text").contains(LINE) & F.col("doc_id").isNotNull()).collect()) == [20]
    assert kept(single(spark, after, documents)) == sorted(["kept"] * 6 + ["loud", "leak"])
    assert "leak" not in kept(clean(spark, docs, documents)) and clean(spark, docs, documents).count() == docs.count() - 1
