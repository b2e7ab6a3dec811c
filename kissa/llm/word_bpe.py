"""Encoding and decoding with a word-level byte-pair vocabulary.

Texts are normalized and split into words as the vocabulary file says (NFC,
white space dropped, lower case, a mark at each word's end). A word's merge
works on two contiguous lists: its parts and the rank of each adjacent pair.
The least rank is found by a scan, the boundary there goes, and only the two
neighbouring ranks are looked up again. Words beyond ``SCAN_PARTS`` parts keep
their pairs in a heap instead, so that a text without spaces stays affordable.

Texts are encoded in the tasks that read them; nothing is shuffled. Each Python
worker loads the vocabulary once and remembers the words that it has merged.

Odd input: a null or empty text has no tokens and decodes to an empty text. The
strings of special tokens in a text become their ids, as in the tokenizer.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import quoted

VOCABULARY = "word_bpe_49k.json"
SCAN_PARTS = 100
REMEMBERED = 1_000_000  # merged words that a worker keeps before it starts anew
NO_PAIR = 1 << 60

# Letters and digits of Unicode 16 that Python's tables may lack, as hexadecimal ranges.
NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B
    1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C
    18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0"""
NEW_DIGITS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
# New capitals and their small letters.
NEW_SMALL = {0xA7CB: 0x264, 0xA7DC: 0x19B, **{c: c + 1 for c in (0x1C89, 0xA7CC, 0xA7CE, 0xA7D2, 0xA7D4, 0xA7DA)},
             **{c: c + 32 for c in range(0x10D50, 0x10D66)}, **{c: c + 27 for c in range(0x16EA0, 0x16EB9)}}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def within(char: str, ranges: str) -> bool:
    return any(int(low, 16) <= ord(char) <= int(high, 16) for low, high in (r.split("-") for r in ranges.split()))


def unknown(char: str) -> bool:
    """Whether Python's tables lack the character."""
    return unicodedata.category(char) == "Cn"


@lru_cache(maxsize=None)
def stand_in(char: str) -> str:
    """A character of the same class that all tables have."""
    if not unknown(char):
        return char
    return "a" if within(char, NEW_LETTERS) else "0" if within(char, NEW_DIGITS) else "\ue000"


class WordBpe(dict):
    """Encoder and decoder of one vocabulary file; as a dict it maps each word to its packed ids."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.strings = pa.array(map(strings.get, range(max(strings) + 1)), pa.string())
        word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split, self.places = word.findall, word.finditer
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        parts = [self.letters[b] for b in word.encode("utf-8", "replace")]
        parts[-1] += self.end
        merged = self.merge(parts) if len(parts) <= SCAN_PARTS else self.merge_long(parts)
        self[word] = packed = np.array([self.ids[p] for p in merged if p in self.ids], np.int32).tobytes()
        return packed

    def merge(self, parts: list[str]) -> list[str]:
        """Merge adjacent parts, least rank first, leftmost among equals."""
        rank = self.ranks.get
        ranks = [rank(pair, NO_PAIR) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_PAIR:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_PAIR)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_PAIR)
        return parts

    def merge_long(self, parts: list[str]) -> list[str]:
        """The same result for a long word: pairs wait in a heap, boundaries in linked lists."""
        n, rank = len(parts), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (r := rank((parts[i], parts[i + 1]), NO_PAIR)) != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has merged otherwise since
            parts[i], parts[j] = left + right, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (r := rank((parts[a], parts[b]), NO_PAIR)) != NO_PAIR:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p]

    def words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Lower case goes character by character: no special form of a final sigma.
        small = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        if small.isascii() or not any(map(unknown, set(small))):
            return self.split(small)
        small = small.translate(NEW_SMALL)
        return [small[m.start():m.end()] for m in self.places("".join(map(stand_in, small)))]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        if "<|" not in text:
            return b"".join(map(self.__getitem__, self.words(text)))
        return b"".join(np.int32(self.special[part]).tobytes() if part in self.special
                        else b"".join(map(self.__getitem__, self.words(part))) for part in self.apart(text))

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The token strings of each list with a space between any two; a null list has none.

        Whole columns are looked up and joined, so that no token becomes a Python object.
        """
        strings = self.strings.take(lists.flatten())
        if strings.null_count:
            raise KeyError("an id that the vocabulary lacks")
        ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), strings), " ")


@lru_cache(maxsize=1)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, text: str = "text", vocabulary: str | None = None, ids: str = "ids") -> DataFrame:
    """Add the token ids of each text as the array ``ids``.

    vocabulary: the file's path on every executor; by default the word-level
    vocabulary in the folder that the environment variable TOKENIZER_DIR names.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = load(_path(vocabulary)).encode
        packed = [encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
    return docs.withColumn(ids, encoded(quoted(text)))


def decode_ids(tokens: DataFrame, ids: str = "ids", vocabulary: str | None = None,
               text: str = "decoded") -> DataFrame:
    """Add the text that the array ``ids`` decodes to."""
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return load(_path(vocabulary)).decode(lists)
    return tokens.withColumn(text, decoded(quoted(ids)))
