"""Jobs over a folder of text tables: each applies one operator to its whole table.

Every function takes (spark, folder) and returns one row per document, page or
conversation with counts and digests of what the operator made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kissa.llm.chat import format_chats, read_back
from kissa.llm.contamination import is_contaminated, match_benchmark
from kissa.llm.context_tree import score_texts
from kissa.llm.learned_quality import fit_quality, measure_texts, score_quality
from kissa.llm.line_runs import drop_repeated_lines
from kissa.llm.page_text import extract_text
from kissa.llm.quality import measures, verdict
from kissa.llm.repeats import remove_repeats
from kissa.llm.simhash import near_duplicate_groups
from kissa.llm.turn_repair import repair_conversations
from kissa.llm.url_rules import judge_urls, rules_table
from kissa.llm.word_bpe import decode_ids, encode_texts
from kissa.llm.word_runs import find_runs
from kissa.session import staged

#: (verdict, host, path)
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, lines before and after dropping those that later documents repeat."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 chance under context trees and under word counts; a tenth is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    lm = F.col("lm")
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"),
        *[lm[c].alias(c) for c in ("n_tokens", "n_known", "train_tokens", "base_score", "score")])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes go because earlier documents hold their passage."""
    kept = F.col("kept")
    removed = F.aggregate(kept["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", kept["n_bytes"].alias("n_bytes"), removed.alias("n_removed"),
        F.size(kept["spans"]).cast("long").alias("n_spans"), F.sha2(kept["bytes"], 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the counts behind the quality rules and whether it passes them."""
    q = F.col("quality")
    base_failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return (measures(_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                    base_failed.alias("base_failed"), (~base_failed & verdict(q)).alias("kept")))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its main text without site templates."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trained text, read back from its formatted tokens."""
    chat = F.col("chat")
    said = F.array_join(F.transform(chat["turns"], lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_chats(turns)).select(
        "conv_id", F.size(chat["turns"]).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(chat["loss_text"]).cast("long").alias("loss_chars"),
        F.sha2(chat["loss_text"], 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether the URL rules allow it, and by which rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the least document id that near copies reach."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it stands in the benchmark and in which items."""
    found = match_benchmark(_table(spark, folder, "documents").select("doc_id", "text"),
                            _table(spark, folder, "benchmark"))
    b = F.col("benchmark")
    return found.select("doc_id", b["n_words"].alias("n_words"), b["n_hit"].alias("n_hit"), F.size(b["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(b["items"], ","), 256).alias("items_sha256"),
                        is_contaminated(b).alias("contaminated"))


def bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its token ids and of the text that they decode to."""
    tokens = decode_ids(encode_texts(_table(spark, folder, "documents").select("doc_id", "text")))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


#: A text counts as good from this chance on.
GOOD_FROM = 0.7


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the learned chance that reviewers call it good; a quarter is held out of training.

    Only good labels are trusted. A document with labels that disagree isn't.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = staged(measure_texts(_table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "measured-texts")
    trusted = (_table(spark, folder, "labels").where(~held_out).groupBy("doc_id")
               .agg((F.min("quality") == 1).alias("trusted")))
    model = fit_quality(docs.where(~held_out).join(trusted, "doc_id", "left"), F.col("trusted"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its periodic word runs: their number, the longest one, and digests of all and of what is left."""
    runs = F.col("found")["runs"]
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (find_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2(F.col("found")["collapsed"], 256).alias("collapsed_sha256")))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation of ``conversations``, what was wrong with its turns, the edits, and a digest of the repaired ones.

    A conversation without a turn has no faults and an empty result.
    """
    r = F.col("repaired")
    said = F.array_join(F.transform(r["turns"], lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = [F.coalesce(r[c], F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    ids, mended = conversations.select("conv_id").distinct(), repair_conversations(turns)
    return (ids.join(mended.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select("conv_id", *counts, F.coalesce(r["audit"], F.lit("")).alias("audit"),
                    F.sha2(F.coalesce(said, F.lit("")), 256).alias("repaired_sha256")))
