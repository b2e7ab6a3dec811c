"""Training-corpus pipeline: documents go through the text operators stage by stage.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``. Each stage's
result is written as Parquet under the shared checkpoint folder and read again as
the next one's documents, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kissa.llm.columns import fresh, quoted, where_computed
from kissa.llm.contamination import is_contaminated, match_benchmark
from kissa.llm.line_runs import drop_repeated_lines
from kissa.llm.quality import keep_good
from kissa.llm.simhash import keep_one_of_each
from kissa.llm.word_bpe import decode_ids, encode_texts
from kissa.session import staged


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that later documents repeat; their n_chars follow the text."""
    out = drop_repeated_lines(docs, lines=fresh(docs, "_lines_before"), dropped=fresh(docs, "_lines_dropped"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[quoted(c) for c in docs.columns])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not reproduce benchmark items."""
    found = fresh(docs, "_benchmark")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return where_computed(match_benchmark(docs, benchmark, into=found), ~is_contaminated(quoted(found))).drop(found)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, and the text that they decode to."""
    return decode_ids(encode_texts(docs))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_near_copies),
    ("decontamination", uncontaminated),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
