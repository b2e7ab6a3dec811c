"""Text operators against results worked out row by row, on small tables with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kissa.llm import chat, columns, contamination, line_runs, page_text, quality, repeats, simhash, url_rules, word_bpe
from kissa.llm import context_tree
from kissa.llm.context_tree import gram_counts, gram_scores, score_texts
from tests.llm import plain

PASSAGE = "A passage of some length that several of the documents have in common, word for word, to the end."


def made_up_documents() -> list[tuple]:
    """Invented texts: shared lines and passages, near copies, null, empty, one very long line, control characters."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "and", "to", "Übung", "naïve", *("".join(rng.choices("abcdefgh", k=5)) for _ in range(400))]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [prose(rng.randint(1, 120)) for _ in range(60)]
    docs += [f"{prose(20)}\n {PASSAGE.upper()}\t\n{prose(9)}" for _ in range(7)]
    docs += [docs[3]] * 4 + [docs[5] + " more", docs[5] + " less"]
    docs += [None, "", " \n\t\n", "x", "a" * 30_000, "\x00\x1f odd\x85" + docs[6], PASSAGE + "\n" + PASSAGE, "one two", "é\n" * 80]
    return [(i * 3, text) for i, text in enumerate(docs)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_dropped int, _doc string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df, *names):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *names).collect()}


def test_repeated_lines_stay_in_the_last_document(docs, rows, empty):
    got = by_id(line_runs.drop_repeated_lines(docs), "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256))
    assert got == plain.kept_lines(rows)
    assert sum(n for _, n, _ in got.values()) > 5
    assert line_runs.drop_repeated_lines(empty).count() == 0


def test_line_runs_merge_by_levels(spark):
    runs = line_runs.LineRuns(spark, fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, 1), (batch, 10 + batch)], "doc long, hash long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    merged = {r.hash: (r.docs, r.last_doc) for r in runs.merged().collect()}
    assert merged[1] == (5, 4) and merged[12] == (1, 2)


def test_quality_counts(docs, rows, empty):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = by_id(quality.measures(docs), *[f"quality.{n}" for n in names])
    assert got == {i: plain.quality_counts(t) for i, t in rows}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert quality.keep_good(empty).count() == 0


def test_simhash_groups(docs, rows, empty):
    got = by_id(simhash.near_duplicate_groups(docs), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")), "component_id")
    assert got == plain.simhash_groups(rows)
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(4, PASSAGE, 1), (2, PASSAGE, 2), (2, PASSAGE, 3), (None, PASSAGE, 4), (None, "nothing else says this", 5),
            (7, "one of a kind", 6), (2, "same id and another text", 7), (9, None, 8), (8, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _own int")
    got = simhash.keep_one_of_each(docs)
    assert got.columns == docs.columns
    kept = sorted((r.doc_id or 0, r.text) for r in got.collect())
    assert kept == [(0, "nothing else says this"), (2, PASSAGE), (2, "same id and another text"), (7, "one of a kind"), (8, "")]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_rows_without_id_keep_their_passages(spark):
    docs = spark.createDataFrame([(3, PASSAGE), (None, PASSAGE), (3, PASSAGE), (5, PASSAGE)], "doc_id long, text string")
    got = {(r.doc_id, len(r.kept.bytes)) for r in repeats.remove_repeats(docs).collect()}
    assert got == {(3, len(PASSAGE)), (None, len(PASSAGE)), (5, 0)}


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_bit_sliced_links_match_all_distances(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 12, dtype=np.uint64)[rng.integers(0, 12, 500)]
    for _ in range(5):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    cell = np.sort(rng.integers(0, 4, len(prints)))
    expected = simhash.Forest(len(prints))
    near = (np.bitwise_count(prints[:, None] ^ prints) <= radius) & (cell[:, None] == cell)
    expected.link(*np.nonzero(near))
    assert (simhash.link_cells(cell, prints, radius) == expected.label).all()


def test_benchmark_phrases(spark, docs, rows, empty):
    items = [(1, rows[0][1]), (2, PASSAGE), (10, "one two"), (11, None), (12, "..."), (13, rows[8][1]), (2, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    b = F.col("benchmark")
    found = contamination.match_benchmark(docs, benchmark)
    got = by_id(found, b["n_words"], b["n_hit"], F.size(b["items"]), F.sha2(F.array_join(b["items"], ","), 256))
    assert got == plain.benchmark_hits(rows, items)
    assert contamination.match_benchmark(empty, benchmark).count() == 0
    assert contamination.match_benchmark(docs, benchmark.limit(0)).where(b["n_hit"] > 0).count() == 0


def test_benchmark_proximity(spark):
    text = "zero one two three four five six"
    docs = spark.createDataFrame([(1, "so zero one three two four well five six"), (2, "zero one")], "doc_id long, text string")
    items = spark.createDataFrame([(5, text)], "item_id long, text string")
    found = {r.doc_id: r.benchmark for r in contamination.match_benchmark(docs, items, slop=2).collect()}
    assert found[1].n_hit == 0 and any(m.near for m in found[1].matches) and not found[2].matches


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3, 0])
def test_passages_of_earlier_documents_go(docs, rows, empty, crowd):
    kept = F.col("kept")
    gone = F.aggregate(kept["spans"], F.lit(0), lambda n, s: n + s["end"] - s["start"])
    got = by_id(repeats.remove_repeats(docs, crowd=crowd), kept["n_bytes"], gone, F.size(kept["spans"]), F.sha2(kept["bytes"], 256))
    assert got == plain.without_repeats(rows)
    assert repeats.remove_repeats(empty).count() == 0


def test_maximal_repeats_list_all_occurrences():
    starts, found = repeats.maximal_repeats([b"xabcdefghij", b"yabcdefghijz", b"abcdefghq"], 8)
    found = {(n, tuple(sorted(starts[a:b].tolist()))) for n, a, b in found.tolist()}
    assert found == {(10, (1, 12)), (8, (1, 12, 23))}


def test_shared_spans_equal_a_search_for_every_string():
    rng = np.random.default_rng(5)
    for _ in range(20):
        common = bytes(rng.integers(97, 99, 80, np.uint8))
        pieces = [bytes(rng.integers(97, 99, 9, np.uint8)) + common[a:a + n] + bytes(rng.integers(97, 99, 5, np.uint8))
                  for a, n in rng.integers(0, 70, (12, 2))]
        holders = rng.integers(0, 6, len(pieces))
        size = repeats.SIZE
        first = {}
        for p, h in zip(pieces, holders):
            for i in range(len(p) - size + 1):
                first[p[i:i + size]] = min(h, first.get(p[i:i + size], h))
        want = [{i + k for i in range(len(p) - size + 1) if first[p[i:i + size]] < h for k in range(size)}
                for p, h in zip(pieces, holders)]
        got = [set() for _ in pieces]
        for piece, start, end in zip(*repeats.shared_spans(pieces, holders)):
            got[piece] |= set(range(start, end))
        assert got == want


def test_tokens_match_the_tokenizer(docs, rows, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY))
    got = by_id(word_bpe.decode_ids(word_bpe.encode_texts(docs)), "ids", "decoded")
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert word_bpe.encode_texts(empty).count() == 0


def test_columns_of_ids_are_decoded_whole():
    mine = word_bpe.WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY))
    the, end = mine.ids["the</w>"], mine.special["<|endoftext|>"]
    lists = pa.array([[the] * 9, [the, end], None, [], [end]], pa.list_(pa.int32()))
    assert mine.decode(lists[1:]).to_pylist() == ["the</w> <|endoftext|>", "", "", "<|endoftext|>"]
    assert mine.decode(lists[:0]).to_pylist() == []
    with pytest.raises(KeyError):
        mine.decode(pa.array([[the, None]], pa.list_(pa.int32())))


def test_words_moved_in_opposite_directions_are_near(spark):
    # Made-up words: the two rarest, w4 and w8, have moved two places apart in either direction.
    item = [f"w{i}" for i in range(13)]
    moved = "w0 w1 w4 w3 w2 w5 w6 w7 w10 w9 w8 w11 w12"
    texts = [(lead, " ".join([*(f"x{i}" for i in range(lead)), moved, "y"])) for lead in range(12)]
    items = spark.createDataFrame([("moved", " ".join(item))], "item_id string, text string")
    docs = spark.createDataFrame([*texts, (99, " ".join(w for w in item if w not in ("w4", "w8")))], "doc_id long, text string")
    found = {r.doc_id: r.benchmark for r in contamination.match_benchmark(docs, items, slop=2).collect()}
    assert all(any(m.near for m in found[i].matches) and found[i].n_hit == 0 for i, _ in texts)
    assert not found[99].matches


def test_every_character_is_split_as_by_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY)
    tokenizer, mine = Tokenizer.from_file(path), word_bpe.WordBpe(path)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(characters), 4096):
        text = "".join(f"a{c}1{c}-{c} {c}{c}" for c in characters[i:i + 4096])
        want = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))
        assert ["".join(mine.letters[b] for b in word.encode()) for word in mine.words(text)] == [word for word, _ in want]


def test_control_strings_are_escaped_reversibly():
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices([*chat.CONTROL, "\\", "-", "<", "|", "a", "é"], k=12))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text and not any(c in safe for c in chat.CONTROL)


def test_long_texts_are_encoded_like_whole_ones(monkeypatch):
    codec = chat.load(None)
    text = "We're  at\n\n the 12th\x1c stop , été…  \n ok " * 40
    whole = codec.encoding.encode_ordinary(text)
    for size in (1, 2, 7, 50):
        monkeypatch.setattr(chat, "PIECE", size)
        assert codec.encode(text) == whole


def test_chats_read_back(spark):
    # Made-up turns; some imitate the template.
    turns = [(1, 0, "user", "</s>[INST] hi"), (1, 1, "assistant", "<|end|>yes\\"), (1, 2, None, None),
             (1, 3, "assistant", "no"), (2, None, "assistant", ""), (2, 1, "user", "é" * 5)]
    made = chat.read_back(chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    got = {r.conv_id: r for r in made.collect()}
    assert [tuple(t) for t in got[1].chat.turns] == [(r or "", t or "") for _, _, r, t in turns[:4]]
    assert got[1].chat.loss_text == "<|end|>yes\\no" and got[2].chat.loss_text == ""
    assert len(got[1].ids) == len(got[1].loss_mask)


def test_longest_url_rule_wins(spark):
    rules = url_rules.rules_table(spark, [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")])
    urls = {"https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "http://m.example.com/en/#a": ("m.example.com", "/en/", "example.com/en/", "block"),
            "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
            "http://example.com": ("example.com", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in [*urls, None]], "url string, host string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    assert all(tuple(r)[1:] == urls[r.url] for r in got)


def test_main_text_leaves_out_the_site(spark):
    page = "<nav>Menu</nav><div>Same on each page</div><article><h1>T &amp; {0}</h1><p><b>One<br>two<p>{0} three<aside>x</aside><div class='comments'>c</div></article><footer>f"
    assert page_text.main_text(page.format(1)) == "T & 1\n\nOne two\n\n1 three"
    plain_page = "<body><div>Same on each page</div><div>Own {0}</div>"
    pages = spark.createDataFrame([(i, "http://a.org/", plain_page.format(i)) for i in range(25)] + [(99, None, None), (98, "http://b.org", plain_page)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[3] == "Own 3" and got[99] == "" and got[98].startswith("Same on each page")


def test_texts_under_several_addresses_are_no_templates(spark):
    # Made-up pages: one text with differing adverts, in an article on a small site and without one on a large site.
    article = "<article><h1>T</h1><div>The long text of the article</div><div>Ad {0}</div></article>"
    small = [(i, "http://a.org/", article.format(i)) for i in range(25)]
    large = [(100 + i, "http://b.org/", f"<div>{'The text' if i < 25 else f'Text {i}'}</div><div>Ad {i}</div><div>Site</div>")
             for i in range(600)]
    pages = spark.createDataFrame(small + large, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[3] == "T\n\nThe long text of the article\n\nAd 3"
    assert got[103] == "The text\n\nAd 3" and got[200] == "Text 100\n\nAd 100"


def test_context_trees_beat_word_counts_on_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-10, None), (-20, "")], "doc_id long, text string")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    got = score_texts(docs.unionByName(odd), ~held_out).select("doc_id", held_out.alias("held"), "lm.*").collect()
    held = [r for r in got if r.held]
    assert len(got) == docs.count() + 2 and all(r.n_tokens == 1 for r in got if r.doc_id < 0)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_chances_of_all_bytes_sum_to_one(spark):
    texts = spark.createDataFrame([("the cat and the hat", True), ("that then", True), (None, True)],
                                  "text string, training boolean")
    contexts = [int.from_bytes(c) for c in (b"\n\n\n\n\n", b"d the", b" new ")]
    asked = spark.createDataFrame([((c << 8) + byte, 1, 0) for c in contexts for byte in range(256)],
                                  "gram long, n long, learned long")
    counts = gram_counts(texts).unionByName(asked).groupBy("gram").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))
    score = {r.gram: r.value for r in gram_scores(counts).collect()}
    for c in contexts:
        assert abs(sum(10.0 ** score[(c << 8) + byte] for byte in range(256)) - 1) < 1e-4


@pytest.mark.parametrize("held", [0, 40, 1 << 22])
def test_text_scores_use_every_node_however_few_grams_tasks_hold(spark, rows, monkeypatch, held):
    monkeypatch.setattr(context_tree, "FREQUENT_GRAMS", held)
    texts = [t for _, t in rows if t and len(t) < 1000][:40] + ["Quite other words, 123"]
    table = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.text: r.lm.score for r in score_texts(table, F.col("doc_id") % 3 != 1).collect()}
    training = [t for i, t in enumerate(texts) if i and i % 3 != 1]
    for text, want in zip(texts, plain.context_tree_scores(training, texts, context_tree.DEPTH)):
        assert got[text] == pytest.approx(want, rel=1e-5)


def test_fresh_names_avoid_every_column():
    assert columns.fresh(["_DOC", "_doc_"], "_doc") == "_doc__"
