"""Windows of whole documents: every token in its place, and few windows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

pytest.importorskip("seiscut.llm")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_has_one_place(spark, tokenizer):
    from tokenizers import Tokenizer

    from seiscut.llm.pattern_packing import pack_whole

    # Made-up texts: null, empty, repeated, long ones, long white space and a special token's name.
    texts = [None, "", "a", *["same words here"] * 30, "long one " * 90, " \n" * 3000 + "x", "é　\U0001F600" * 40, "<|endoftext|> it's 12"]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(4)
    out = pack_whole(docs.unionByName(docs.where("doc_id = 5")), tokenizer, window=64).collect()

    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(texts)}
    windows: dict[int, list] = {}
    for r in out:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
        assert r["length"] == 64 or r["piece"] == 0
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, own in ids.items():
        pieces = sorted((r["piece"], r["start"], r["length"]) for r in out if r["doc_id"] == i)
        assert sum(n for _, _, n in pieces) == len(own) * (2 if i == 5 else 1)
        if i != 5:
            assert [p for p, _, _ in pieces] == list(range(-(-len(own) // 64)))
    for parts in windows.values():
        starts = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == starts[:-1].tolist() and starts[-1] <= 64


def test_empty_table(spark, tokenizer):
    from seiscut.llm.pattern_packing import pack_whole

    assert pack_whole(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


@pytest.mark.parametrize("pieces", [10, 1000, 1_000_000])
def test_plan_is_close_to_the_least_number_of_windows(pieces):
    from seiscut.llm.pattern_packing import places, plan_windows

    lengths = np.random.default_rng(pieces).integers(1, 101, pieces)
    histogram = np.bincount(lengths, minlength=129)
    plan = plan_windows(histogram)
    used = np.zeros(129, int)
    for parts, times in plan:
        assert sum(parts) <= 128
        np.add.at(used, parts, times)
    assert (used == histogram).all()
    assert sum(times for _, times in plan) <= 1.002 * lengths.sum() / 128 + 2
    assert all((np.diff(rows[:, 0]) > 0).all() for rows in places(plan).values())
