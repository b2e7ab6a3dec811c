"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule names a measure of the text and the range in which a good document
lies. Measures are built-in expressions over the text, its words and its
lines, so the whole filter runs in the JVM, in one pass and without a shuffle.

Odd input: a null or empty text has no words, measures 0 and fails the rule on
the least number of words. A line or word counts as often as it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import SPACE, fresh, quoted, where_computed, words_of

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "a", "in", "is", "it", "for", "was", "on", "are", "this",
    "der", "die", "das", "und", "zu", "den", "nicht", "von", "sich", "des", "auf", "für", "ist", "im", "dem", "ein",
    "le", "la", "les", "et", "un", "une", "du", "que", "est", "pour", "qui", "dans", "par", "sur", "au", "pas",
    "el", "los", "las", "y", "en", "se", "por", "con", "para", "una", "su", "al", "lo", "como", "más", "o",
]


@dataclass(frozen=True)
class Rule:
    """A good document's ``measure`` is at least ``least`` and at most ``most`` (None: no limit)."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Thresholds in the manner of published web-corpus filters. They hold for prose in the languages above.
RULES = [
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
    Rule("mean_word_length", least=2, most=12),
    Rule("symbol_word_ratio", most=0.25),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("letter_word_ratio", least=0.6),
    Rule("stop_words", least=2),
]


def measures(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the struct ``into`` with every measure a rule can name.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are counts;
    the ratios derive from them. A repeated word lies in a window of three
    words that the text holds twice or more. Windows compare by 64-bit hash.
    """
    source, columns = quoted(text), docs.columns
    words, windows, counts = (fresh([*columns, into], n) for n in ("_words", "_windows", "_counts"))
    w = quoted(words)
    lines = F.filter(F.split(F.coalesce(source, F.lit("")), "\n", -1), lambda x: x.rlike(f"[^{SPACE}]"))
    hashed = F.transform(w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"),
                                                  i.alias("i")))
    counted = docs.withColumn(words, words_of(source)).withColumns({
        windows: F.sort_array(F.slice(hashed, 1, F.greatest(F.size(w) - 2, F.lit(0)))),
        counts: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.coalesce(F.char_length(F.regexp_replace(source, r"[^#*$%&|<>]+", "")), F.lit(0)).cast("long")
            .alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("stop_words"),
            F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))).cast("long").alias("letter_words")),
    }).drop(words)
    s, c = quoted(windows), quoted(counts)
    twice = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).__or__(x["h"] == F.get(s, i + 1)["h"]))
    starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
    # A window adds its three words, less those that the window before it has added.
    covered = F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                          lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(3))).alias("n")),
                          lambda a: a["n"].cast("long"))
    repeats = fresh([*columns, into, windows, counts], "_repeats")
    r = quoted(repeats)
    per = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return (counted.withColumn(repeats, covered)
            .withColumn(into, F.struct(
                c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
                c["n_dup_lines"].alias("n_dup_lines"), r.alias("n_repeat_words"), c["stop_words"].alias("stop_words"),
                per(c["word_chars"], c["n_words"]).alias("mean_word_length"),
                per(c["n_symbols"], c["n_words"]).alias("symbol_word_ratio"),
                per(c["n_dup_lines"], c["n_lines"]).alias("duplicate_line_ratio"),
                per(c["letter_words"], c["n_words"]).alias("letter_word_ratio"),
                per(r, c["n_words"]).alias("repeat_word_ratio")))
            .drop(windows, counts, repeats))


def verdict(measured: Column, rules: list[Rule] = RULES) -> Column:
    """True where every rule holds."""
    holds = F.lit(True)
    for rule in rules:
        value = measured[rule.measure]
        if rule.least is not None:
            holds = holds & (value >= rule.least)
        if rule.most is not None:
            holds = holds & (value <= rule.most)
    return holds


def keep_good(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    into = fresh(docs, "_quality")
    return where_computed(measures(docs, text, into), verdict(quoted(into), rules)).drop(into)
