"""Chat formatting at token level: conversations as ids with a loss mask.

Role and text of each turn are encoded on their own, and reserved ids mark where
a turn, its text and its end lie. Ids of the vocabulary and reserved ids do not
overlap, so no text can forge a turn. Control strings of this and other templates
that occur in a text are escaped, so that the printed form is safe as well: a
backslash becomes two, and ``\\-`` is put behind a control string's first character.

The loss covers the assistant's texts and the id that ends each of them. Its mask is
a prefix sum over +1 where such a text begins and -1 behind its end.

Odd input: null roles and texts are empty. Rows of one conversation are ordered by
turn (null first), then role and text; a repeated row is a turn of its own.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.llm.columns import quoted

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = [TURN, TEXT, END]
CONTROL = [*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
           "<|startoftext|>", "<|endoftext|>"]
PIECE = 100_000  # characters that are encoded at once, at least; the encoder's splitter works recursively

# A blank behind a word: the splitter never joins the two, so a text may be cut in between.
_GAP = regex.compile(r"(?<=[^\s])[ \n]")
_TO_ESCAPE = regex.compile(r"\\|" + "|".join(map(regex.escape, CONTROL)))
_ESCAPED = regex.compile(r"\\(\\|-)")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\-" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\\" if m[1] == "\\" else "", text)


class ChatCodec:
    """A byte-level vocabulary with three reserved ids behind its own."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.turn, self.text, self.end = range(max(ranks.values()) + 1, max(ranks.values()) + 4)

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose control strings are escaped."""
        ids, at = [], 0
        while at < len(text):
            gap = _GAP.search(text, at + PIECE)
            end = gap.start() if gap else len(text)
            ids += self.encoding.encode_ordinary(text[at:end])
            at = end
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return unescape(self.encoding.decode_bytes(ids.tolist()).decode("utf-8"))

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Role and text of each turn."""
        marks = (np.flatnonzero(ids == mark) for mark in (self.turn, self.text, self.end))
        return [(self.decode(ids[a + 1:b]), self.decode(ids[b + 1:c])) for a, b, c in zip(*marks)]


@lru_cache(maxsize=1)
def load(path: str | None) -> ChatCodec:
    return ChatCodec(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", trained: str = "assistant", vocabulary: str | None = None) -> DataFrame:
    """(conversation, ``ids``, ``loss_mask``, ``formatted``): a row per conversation.

    ids: array<int>; loss_mask: one boolean per id; formatted: the printed form.
    vocabulary: path of a rank file on every executor, by default the byte-level
    one in the folder that the environment variable TOKENIZER_DIR names.
    """
    @F.arrow_udf("struct<printed:string,ids:array<int>>")
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        codec, out = load(vocabulary), []
        for role, text in zip(roles, texts):
            role, text = escape(role.as_py() or ""), escape(text.as_py() or "")
            out.append({"printed": f"{TURN}{role}{TEXT}{text}{END}",
                        "ids": [codec.turn, *codec.encode(role), codec.text, *codec.encode(text), codec.end]})
        return pa.array(out, pa.struct([("printed", pa.string()), ("ids", pa.list_(pa.int32()))]))

    @F.arrow_udf("array<boolean>")
    def mask(ids: pa.Array) -> pa.Array:
        codec, out = load(vocabulary), []
        own = np.array([codec.turn, *codec.encode(escape(trained)), codec.text], np.int32)
        for row in ids:
            row = row.values.to_numpy(zero_copy_only=False)
            starts, texts, ends = (np.flatnonzero(row == m) for m in (codec.turn, codec.text, codec.end))
            mine = np.array([np.array_equal(row[a:b + 1], own) for a, b in zip(starts, texts)], bool)
            change = np.zeros(len(row) + 1, np.int8)
            change[texts[mine] + 1] += 1
            change[ends[mine] + 1] -= 1
            out.append(np.cumsum(change[:-1]).astype(bool))
        return pa.array(out, pa.list_(pa.bool_()))

    encoded = turns.select(quoted(conversation).alias("conversation"), quoted(turn).alias("turn"),
                           encode(quoted(role), quoted(text)).alias("encoded"))
    chats = (encoded.groupBy("conversation")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "encoded.printed", "encoded.ids"))).alias("parts")))
    return (chats.select("conversation", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids"),
                         F.array_join(F.transform("parts", lambda p: p["printed"]), "").alias("formatted"))
            .select(F.col("conversation").alias(conversation), "ids", mask("ids").alias("loss_mask"), "formatted"))


def read_back(chats: DataFrame, vocabulary: str | None = None, into: str = "chat") -> DataFrame:
    """Add the struct ``into`` with the ``turns`` (role, text) and the ``loss_text`` that the ids hold."""
    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,loss_text:string>")
    def read(ids: pa.Array, masks: pa.Array) -> pa.Array:
        codec, out = load(vocabulary), []
        for row, mask in zip(ids, masks):
            row = row.values.to_numpy(zero_copy_only=False)
            loss = row[mask.values.to_numpy(zero_copy_only=False)]
            trained = np.split(loss, np.flatnonzero(loss == codec.end) + 1)
            out.append({"turns": [{"role": r, "text": t} for r, t in codec.turns(row)],
                        "loss_text": "".join(codec.decode(x[:-1]) for x in trained if len(x))})
        return pa.array(out, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                                        ("loss_text", pa.string())]))
    return chats.withColumn(into, read("ids", "loss_mask"))
