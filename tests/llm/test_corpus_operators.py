"""Corpus operators against plain versions of what they compute, on small invented texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import pytest

pytest.importorskip("seiscut.llm")

SPACE = r"[\x20\x09-\x0D]+"


def rows(spark, texts, **more):
    data = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = {"source": "string", "n_chars": "long"}
    return spark.createDataFrame(data, "doc_id long, text string" + "".join(f", {c} {kinds[c]}" for c in more))


def invented(n: int, seed: int) -> str:
    """Made-up running text of n words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ra", "to", "mi", "sel", "un"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


ODD = [None, "", " \n ", "one", "One", "two words", "é" * 50, "x " * 3000]


def test_components_join_long_chains(spark):
    from seiscut.llm.components import connected_components

    chain = [(i, i + 1) for i in range(300)] + [(1000, 1005), (1005, 1002), (7000, 7000)]
    random.Random(1).shuffle(chain)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = connected_components(spark.createDataFrame(chain, "a long, b long").repartition(5)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {i: 0 for i in range(301)} | dict.fromkeys((1000, 1002, 1005), 1000) | {7000: 7000}
    assert {r["node"]: r["root"] for r in found} == expected


def test_exact_duplicates(spark):
    from seiscut.llm.exact_dedup import exact_duplicates

    texts = [*ODD, "two\twords", "two  words", *["copy me"] * 40]
    out = {r["doc_id"]: r for r in exact_duplicates(rows(spark, texts), capacity=3).collect()}
    bare = [re.sub(SPACE, "", t or "") for t in texts]
    for i, own in enumerate(bare):
        same = [j for j, other in enumerate(bare) if other == own]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        got = out[i]
        assert (got["keep_id"], got["group_size"], got["kept"]) == (keep, len(same), keep == i)
        assert got["text_sha256"] == hashlib.sha256(own.encode()).hexdigest()


def test_index_splits_full_buckets(spark):
    from seiscut.llm.exact_dedup import build_index
    from pyspark.sql import functions as F

    index = build_index(spark.range(2000).select(F.xxhash64("id").alias("key")), capacity=100)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 100 and len(sizes) > 20


def near_brute(texts):
    """Component of every text by comparing all pairs."""
    sets = []
    for t in texts:
        w = [x for x in re.split(SPACE, (t or "").lower()) if x]
        sets.append({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    """Sixty invented texts, most of each the same passage: only true copies of a text are compared and linked."""
    from seiscut.llm.near_dedup import _meeting, near_duplicates

    passage = invented(70, 99)
    texts = [f"{invented(20, 500 + k)} {passage} {invented(15 + k % 3, 900 + k)}" for k in range(60)]
    texts += [t + " with a new end" for t in texts[:5]] + [passage, passage + " again"]
    table = rows(spark, texts)
    alone = table.selectExpr("doc_id", "doc_id as root", "text")
    brute = near_brute(texts)
    linked = {i for i, (_, root) in enumerate(brute) if sum(r == root for _, r in brute) > 1}
    pairs = [(r["a"], r["b"]) for r in _meeting(alone).collect()]
    assert {i for pair in pairs for i in pair} >= linked and len(pairs) < len(texts)
    out = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table).collect()}
    assert out == dict(enumerate(brute))


def test_near_duplicates(spark):
    from seiscut.llm.near_dedup import near_duplicates

    base = invented(200, 5).split()
    family = []
    for k in range(25):  # copies that are near their source, but not always near each other
        words = list(base)
        for at in random.Random(k).sample(range(200), 5):
            words[at] = f"changed{k}"
        family.append(" ".join(words))
    texts = [*ODD, *family, " ".join(base), *(invented(60, s) for s in range(20)), *["same words here again now"] * 5]
    out = {r["doc_id"]: r for r in near_duplicates(rows(spark, texts)).collect()}
    for i, (n, root) in enumerate(near_brute(texts)):
        assert (out[i]["n_shingles"], out[i]["component_id"], out[i]["kept"]) == (n, root, root == i), i


def test_superminhash_estimates_similarity():
    import numpy as np

    from seiscut.llm.near_dedup import superminhash

    both, a, b = np.split(np.random.default_rng(2).integers(1, 2**63, 1000).astype(np.uint64), [600, 800])
    sets = np.concatenate([both, a, both, b, both[:1]])
    first, second, single = superminhash(sets, np.array([800, 800, 1]), 256)
    assert abs((first == second).mean() - 0.6) < 0.1
    assert len(set((single >> np.uint64(56)).tolist())) == 256  # one element fills every slot, each at its own rank


def passages_brute(texts, size=400):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[s : s + size] for t in data for s in range(len(t) - size + 1))
    for t in data:
        gone = bytearray(len(t))
        for s in range(len(t) - size + 1):
            if seen[t[s : s + size]] > 1:
                gone[s : s + size] = b"\1" * size
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        yield len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def test_repeated_passages(spark):
    from seiscut.llm.repeated_passages import remove_repeated_passages

    shared = invented(150, 9)
    texts = [invented(60 + 7 * k, 50 + k) + shared[: 380 + 9 * k] + invented(40, 80 + k) for k in range(12)]
    texts += [*ODD, shared + invented(90, 3) + shared, shared[:399], shared[:400], *[invented(100, 4)] * 3, "ab" * 500]
    out = {r["doc_id"]: r for r in remove_repeated_passages(rows(spark, texts)).collect()}
    for i, expected in enumerate(passages_brute(texts)):
        got = out[i]
        assert (got["n_bytes"], got["n_removed"], got["n_spans"], got["kept_sha256"]) == expected, i


def test_order_fingerprints(spark):
    from seiscut.llm.order_minhash import fingerprints_with_edits

    texts = [*ODD, *(invented(300, s) for s in range(6)), "ab cd " * 2000]
    out = sorted(fingerprints_with_edits(rows(spark, texts)).collect(), key=lambda r: r["doc_id"])
    whole = [t or "" for t in texts]
    for i, (t, r) in enumerate(zip(whole, out, strict=True)):
        cut = len(t) // 4
        edited = t[: len(t) - cut] + whole[(i + 1) % len(whole)][:cut]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["n_chars"] == len(t) and 0 <= r["near_next"] <= 1
    assert out[0]["fingerprint"] == out[1]["fingerprint"] and out[0]["near_next"] == 1
    plain = out[len(ODD) : -1]
    assert sum(r["near_edited"] for r in plain) > 3 * sum(r["near_next"] for r in plain)


def test_fingerprints_follow_word_order(spark):
    from pyspark.sql import functions as F
    from seiscut.llm.order_minhash import likeness, signature

    words = invented(400, 1).split()
    moved = " ".join(words[200:] + words[:200])
    row = rows(spark, [" ".join(words)]).select(likeness(signature(F.col("text")), signature(F.lit(moved))).alias("x")).first()
    assert row["x"] < 0.9  # the same words in another order


def test_fingerprints_draw_on_all_word_pairs(spark):
    from pyspark.sql import functions as F
    from seiscut.llm.order_minhash import likeness, signature

    words = [f"w{i}" for i in range(600)]
    changed = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(600)]
    whole = signature(F.lit(" ".join(words)))
    # 24 components with two pairs each hang on about 90 words, and new pairs displace them about as often.
    assert rows(spark, changed).where(likeness(signature(F.col("text")), whole) < 1).count() > 140


def test_repeated_word_pairs_are_numbered_in_text_order(spark):
    from pyspark.sql import functions as F
    from seiscut.llm.order_minhash import _kmers, _numbered

    texts = ["ab cd " * 700 + "ef ab cd gh", "ab cd " * 300, "ab cd ef", "ab", ""]
    got = rows(spark, texts).select("doc_id", _numbered(_kmers(F.col("text"))).alias("k")).orderBy("doc_id").collect()
    at = [dict(zip(r["k"]["places"], r["k"]["hashes"], strict=True)) for r in got]
    assert [sorted(x) for x in at] == [list(range(n)) for n in (1403, 599, 2, 1, 0)]
    assert all(len({*x.values()}) == len(x) for x in at)
    assert all(at[0][i] == h for i, h in at[1].items()) and at[2][0] == at[0][0]


def test_mix_keeps_every_source_near_its_share_at_any_length(spark):
    """Deviation from the exact weights asked for, over thousands of blocks."""
    from seiscut.llm.mixing import MOST_OFF, mix_sources

    weights = {"a": 0.5, "b": 0.31, "c": 0.18, "d": 0.0099, "e": 0.0001} | {f"s{k}": 0.003 * k**0.5 for k in range(1, 12)}
    total = sum(weights.values())
    length = 30_000
    counts = {s: int(length * w / total) + 2 for s, w in weights.items()}
    docs = spark.createDataFrame([(s, n) for s, n in counts.items()], "source string, n int")
    docs = docs.selectExpr("source", "explode(sequence(1, n)) as k").selectExpr("source", "xxhash64(source, k) as doc_id")
    order = [r["source"] for r in mix_sources(docs, weights, block_rows=1).orderBy("mix_position").select("source").collect()]
    assert collections.Counter(order) == counts
    placed = dict.fromkeys(weights, 0)
    for t, s in enumerate(order[:length], 1):
        placed[s] += 1
        assert abs(placed[s] - t * weights[s] / total) < MOST_OFF
        if t % 500 == 0:
            assert all(abs(n - t * weights[x] / total) < MOST_OFF for x, n in placed.items())


def test_mix_loses_no_row(spark):
    from seiscut.llm.mixing import in_mixed_order, mix_sources

    source = ["big"] * 700 + ["small"] * 90 + [None] * 10
    docs = rows(spark, ["t"] * 800, source=source)
    out = sorted(mix_sources(docs, {"big": 1, "small": 1}, block_rows=8).collect(), key=lambda r: r["mix_position"])
    assert sorted(r["doc_id"] for r in out) == list(range(800))
    assert sorted({r["mix_block"] for r in out}) == list(range(88 + 12 + 2))
    assert 7 <= sum(r["source"] == "small" for r in out[:24]) <= 16
    assert in_mixed_order(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    from seiscut.llm.packing import pack

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *(invented(20 * s, s) for s in range(60)), invented(9000, 1)]
    tokenizer, ids = Tokenizer.from_file(path), {}
    for i, t in enumerate(texts):
        ids[i] = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    found, sequences = collections.defaultdict(int), collections.defaultdict(list)
    for r in sorted(pack(rows(spark, texts), path).collect(), key=lambda r: (r["doc_id"], r["start"])):
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == found[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece))
        found[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= sum(found.values()) / 4096 * 1.05 + 1


def test_sequences_follow_the_source_mix(spark):
    import corpus_pipeline

    source = ["first"] * 300 + ["second"] * 300  # ids are assigned source by source
    docs = rows(spark, [invented(150, 1)] * 600, source=source)
    mixed = corpus_pipeline.mix(spark, docs, "")
    out = corpus_pipeline.sequences(spark, mixed, "").collect()
    half = max(r["sequence_id"] for r in out) / 2
    early = [source[r["doc_id"]] for r in out if r["sequence_id"] < half]
    assert len({r["doc_id"] for r in out}) == 600
    assert 0.35 < early.count("first") / len(early) < 0.65


def test_copies_are_dropped_by_row(spark):
    import corpus_pipeline

    a, b, c = (invented(80, s) for s in (1, 2, 3))
    data = [(1, a)] * 30 + [(2, b), (3, b), (3, c)]  # a row loaded many times, and two texts under one id
    docs = spark.createDataFrame(data, "doc_id long, text string")
    for drop in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted(r["text"] for r in drop(spark, docs, "").collect()) == sorted([a, b, c])


def test_quality_separates_held_out_texts(spark):
    from seiscut.llm.quality import quality_of_documents

    texts = [invented(80, s).capitalize() + "." if s % 3 else invented(80, s).upper().replace(" ", "!! ") for s in range(300)] + ODD
    docs = rows(spark, texts, n_chars=[None] * len(texts))
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "if(doc_id % 50 = 0, null, int(doc_id % 3 > 0)) quality")
    out = quality_of_documents(docs, labels, labels.doc_id % 5 == 0).collect()
    assert len(out) == len(texts) and all(0 <= r["score"] <= 1 for r in out)
    assert all(r["predicted"] == (r["doc_id"] % 3 > 0) for r in out if r["doc_id"] < 300 and r["doc_id"] % 5 == 0)


def test_language_model_counts_and_normalises(spark):
    import math

    import numpy as np
    from pyspark.sql import functions as F
    from seiscut.llm.language_model import CLASSES, CONTEXT, LogBilinear, language_model_scores

    texts = [*ODD, *(invented(120, s) for s in range(40))]
    out = language_model_scores(rows(spark, texts), F.col("doc_id") % 4 > 0).collect()
    tokens = [[w for w in re.split(SPACE, (t or "").lower()) if w] + ["\n"] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    for r in out:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
        assert r["base_score"] == pytest.approx(base) and r["n_tokens"] == len(own)
        assert r["n_known"] == sum(counts[w] > 0 for w in own) and r["train_tokens"] == counts.total()
    net = np.random.default_rng(1)
    model = LogBilinear(net.normal(size=(CLASSES + 1, 16)), np.ones((CONTEXT, 16)), net.normal(size=(CLASSES, 16)), np.zeros(CLASSES))
    before = np.tile([1, 2, 3, CLASSES], (CLASSES, 1))
    assert np.exp(model.log_probabilities(before, np.arange(CLASSES))).sum() == pytest.approx(1)


def test_main_text():
    from seiscut.llm.html_text import main_text

    long = "The ship was in the harbour for a week and the crew went on land to buy what they had not found at sea."
    page = f"""<html><head><title>No</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">{long}</div><h1>Caf&eacute; &amp; sea</h1><p>{long}<br>Next\n line</p><p>Short.</p>
      <div id=comments><p>{long}</p></div><form><p>{long}</p></form><footer>{long}</footer><p>cut &am"""
    assert main_text(page) == f"Café & sea\n\n{long} Next line\n\nShort.\n\ncut &am"
    assert main_text(f"<div>{long}</div><article><p>Tiny</article><p>{long}") == "Tiny"
    assert main_text("") == "" and main_text("<a href=x") == "" and main_text("<nav>a</nav>") == ""


def test_section_tokens_add_up(spark):
    from seiscut.llm.token_counts import _encoding, tokens_by_section

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*ODD, "a line\n\n  another é\r\nend", "\n\n\n"]
    for owner in ("first", "last"):
        out = collections.defaultdict(list)
        for r in tokens_by_section(rows(spark, texts), ranks, owner=owner).collect():
            out[r["doc_id"]].append((r["section"], r["start"], r["end"], r["n_tokens"], r["doc_tokens"]))
        for i, t in enumerate(texts):
            parts, n = sorted(out[i]), len(_encoding(ranks)[0].encode_ordinary(t or ""))
            assert sum(p[3] for p in parts) == n and all(p[4] == n for p in parts)
            assert [(t or "")[a:b] for _, a, b, _, _ in parts] == (re.findall(r"[^\n]*\n|[^\n]+", t or "") or [""])
