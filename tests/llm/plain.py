"""The text operators' results worked out the plain way, row by row, for small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from math import exp, lgamma, log, log10, pi

import numpy as np
import xxhash

SPACE = " \t\n\v\f\r"
WORD = re.compile("[^\x20\x09-\x0d]+")


def sha(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def kept_lines(docs: list[tuple]) -> dict:
    """id -> (lines, dropped, digest of the kept text)."""
    key = lambda line: lower(line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == doc]
        out[doc] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    return out


def quality_counts(text: str | None) -> tuple:
    words, text = WORD.findall(text or ""), text or ""
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def simhash(text: str | None) -> int:
    words = WORD.findall(lower(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_groups(docs: list[tuple], radius: int = 3) -> dict:
    """id -> (fingerprint, least linked id)."""
    ids, prints = [d for d, _ in docs], np.array([simhash(t) for _, t in docs], np.uint64)
    group = dict(zip(ids, ids))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= radius) for p in prints]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            least = min(group[ids[j]] for j in others)
            for j in others:
                changed |= group[ids[j]] != least
                group[ids[j]] = least
    return {d: (f"{int(p):016x}", group[d]) for d, p in zip(ids, prints)}


def benchmark_hits(docs: list[tuple], items: list[tuple], window: int = 13) -> dict:
    """id -> (words, hit words, items found, digest of their ids)."""
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - window + 1)):
            if words:
                windows[tuple(words[i:i + window])].add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    found |= own
                    hit |= set(range(i, i + size))
        out[doc] = len(words), len(hit), len(found), sha(",".join(sorted(found)))
    return out


def without_repeats(docs: list[tuple], size: int = 50) -> dict:
    """id -> (bytes, removed, spans, digest of what is left)."""
    first = {}
    texts = sorted((d, (t or "").encode()) for d, t in docs)
    for doc, text in texts:
        for i in range(len(text) - size + 1):
            first.setdefault(text[i:i + size], doc)
    out = {}
    for doc, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - size + 1):
            if first[text[i:i + size]] < doc:
                gone[i:i + size] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((gone[1:] < gone[:-1]).sum())
        out[doc] = len(text), int(gone.sum()), spans, sha(kept)
    return out


def context_tree_scores(training: list[str], texts: list[str], depth: int) -> list[float]:
    """log10 chance of each text under the weighted context trees, node by node."""
    def steps(text):
        data = b"\n" * depth + b" ".join(text.encode().lower().split()) + b"\n"
        for at in range(depth, len(data)):
            for bit in range(8):
                yield data[at - depth:at], 1 << bit | data[at] >> (8 - bit), data[at] >> (7 - bit) & 1

    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in training:
        for context, node, one in steps(text):
            for d in range(depth + 1):
                counts[context[depth - d:], node][one] += 1
                if d:
                    children[context[depth - d + 1:], node].add((context[depth - d:], node))

    @cache
    def weigh(key):
        zeros, ones = counts[key]
        estimate = lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)
        if len(key[0]) == depth:
            return estimate, 1.0
        below = sum(weigh(child)[0] for child in children[key])
        high = max(estimate, below)
        weighted = high + log((exp(estimate - high) + exp(below - high)) / 2)
        return weighted, exp(estimate - weighted) / 2

    def chance(context, node):
        mixed, rest, known = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            key = context[depth - d:], node
            if key not in counts:
                break
            known = (counts[key][1] + 0.5) / (sum(counts[key]) + 1)
            mixed, rest = mixed + rest * weigh(key)[1] * known, rest * (1 - weigh(key)[1])
        return mixed + rest * known

    return [sum(log10(p if one else 1 - p) for context, node, one in steps(text) for p in [chance(context, node)])
            for text in texts]
