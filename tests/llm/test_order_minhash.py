"""Order MinHash signatures against a plain version, on small invented texts."""

from __future__ import annotations

import collections
import random

import pytest
import xxhash

pytest.importorskip("seiscut.llm")


def chained(*values: int | str) -> int:
    """The 64-bit hash of several values, each seeded with the one before; small numbers take four bytes."""
    seed = 42
    for v in values:
        data = v.encode() if isinstance(v, str) else v.to_bytes(4 if 0 <= v < 2**16 else 8, "little", signed=True)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - 2**64 if seed >= 2**63 else seed


def murmur(*values: int) -> int:
    """The 32-bit murmur hash of 64-bit integers, each seeded with the one before."""
    h, full = 42, 0xFFFFFFFF

    def turn(x: int, by: int) -> int:
        return (x << by | x >> 32 - by) & full

    for v in values:
        for k in (v & full, v >> 32 & full):
            h = turn(h ^ turn(k * 0xCC9E2D51 & full, 15) * 0x1B873593 & full, 13) * 5 + 0xE6546B64 & full
        h ^= 8
        h = (h ^ h >> 16) * 0x85EBCA6B & full
        h = (h ^ h >> 13) * 0xC2B2AE35 & full
        h ^= h >> 16
    return h - 2**32 if h >= 2**31 else h


def plain_signature(text: str, components: int) -> list[int]:
    words = text.split()
    kmers = [chained(a, b) for a, b in zip(words, words[1:])] if len(words) > 1 else [chained(w) for w in words]
    seen: collections.Counter[int] = collections.Counter()
    numbered = []
    for k in kmers:
        numbered.append(chained(k, seen[k]))
        seen[k] += 1
    out = []
    for j in range(1, components + 1):
        least = sorted(range(len(numbered)), key=lambda i: chained(numbered[i], j))[:2]
        first, last = min(least), max(least)
        out.append(murmur(numbered[first], numbered[last]))
    return out


def test_signature_equals_a_plain_order_minhash(spark):
    from seiscut.llm.order_minhash import COMPONENTS, signature

    pick = random.Random(4)
    texts = [" ".join(pick.choice(["ra", "to", "mi", "sel"]) for _ in range(n)) for n in (1, 2, 3, 10, 80, 400)]
    texts += ["same same", "same same same", " spaced \n out\ttext ", "é ü ñ"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["sig"] for r in docs.select("doc_id", signature(docs["text"]).alias("sig")).collect()}
    assert found == {i: plain_signature(t, COMPONENTS) for i, t in enumerate(texts)}


def test_texts_without_words_share_a_signature(spark):
    from seiscut.llm.order_minhash import signature

    docs = spark.createDataFrame([(None,), ("",), (" \n ",)], "text string")
    assert len({tuple(r[0]) for r in docs.select(signature(docs["text"])).collect()}) == 1
