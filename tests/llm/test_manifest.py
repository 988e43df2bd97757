"""The Merkle manifest against a tree built by hand."""

from __future__ import annotations

import hashlib

import pytest

pytest.importorskip("seiscut.llm")

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """The top of a tree and the siblings met on the way from one leaf."""
    met = []
    while len(nodes) > 1:
        start = at // 8 * 8
        met += [n for i, n in enumerate(nodes[start : start + 8], start) if i != at]
        nodes, at = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], met


def test_equals_a_tree_built_by_hand(spark):
    from pyspark.sql import functions as F

    from seiscut.llm.manifest import manifest

    # 65 leaves give a last run of one node on two levels; the other groups have 1, 8 and 9.
    langs = ["en"] * 65 + ["é"] + [None] * 8 + [""] * 9
    rows = [(1000 - i, None if i % 7 == 0 else "web", lang, i if i % 5 else None, [None, "", "Text é", "plain"][i % 4]) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5).withColumn("root", F.lit("clash"))
    docs = docs.withColumn("now", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    found = {r["doc_id"]: r for r in manifest(docs, presented={"text": "now"}).collect()}

    groups = {lang: sorted(r for r in rows if r[2] == lang) for lang in (None, "", "en", "é")}
    tops = [climb([leaf(r) for r in group], 0)[0] for group in groups.values()]
    root = climb(tops, 0)[0]
    assert len(found) == len(rows)
    for k, group in enumerate(groups.values()):
        for i, row in enumerate(group):
            got = found[row[0]]
            met = climb([leaf(r) for r in group], i)[1] + climb(tops, k)[1]
            assert (got["leaf"], got["subroot"], got["root"]) == (leaf(row), tops[k], root)
            assert got["proof_sha256"] == digest(*met)
            altered = row[0] % 2 == 0 and row[4] == "Text é"
            assert got["verified"] == (not altered) == (got["folded_root"] == root)


def test_single_repeated_and_no_documents(spark):
    from seiscut.llm.manifest import manifest

    row = (7, "web", "en", 4, "text")
    single = manifest(spark.createDataFrame([row], COLUMNS)).first()
    assert single["leaf"] == single["subroot"] == single["root"] == leaf(row) and single["verified"]
    assert single["proof_sha256"] == digest("")
    twice = manifest(spark.createDataFrame([row, row, (None,) * 5], COLUMNS)).collect()
    assert len(twice) == 3 and all(r["verified"] for r in twice)
    assert manifest(spark.createDataFrame([], COLUMNS)).count() == 0
