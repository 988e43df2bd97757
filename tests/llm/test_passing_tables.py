"""Long jobs leave no more tables in the checkpoint folder than their results read."""

from __future__ import annotations

import os

from seiscut.session import checkpoint_dir, materialize, outcome_of


def tables(spark) -> set[str]:
    folder = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "tables")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_outcome_stays_and_what_it_was_made_from_goes(spark):
    outside = materialize(spark.range(5))
    before = tables(spark)

    def doubled():
        inner = outcome_of(lambda: materialize(outside.selectExpr("id * 2 as id")))
        return materialize(inner).selectExpr("id + 1 as id")

    out = outcome_of(doubled)
    assert len(tables(spark) - before) == 1 and before <= tables(spark)
    assert sorted(r.id for r in out.collect()) == [1, 3, 5, 7, 9]
    assert outside.count() == 5


def test_corpus_jobs_remove_their_passing_tables(spark):
    """Texts made up for the test: two share a long passage, two are copies."""
    from seiscut.llm.near_dedup import near_duplicates
    from seiscut.llm.repeated_passages import remove_repeated_passages

    passage = " ".join(f"word{k}" for k in range(120))
    texts = [f"one {passage}", f"{passage} two", "a short text of seven words only", "a short text of seven words only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    before = tables(spark)
    passages = remove_repeated_passages(docs)
    assert len(tables(spark) - before) == 3  # digests of all texts, texts to cut, and where
    assert {r.doc_id: r.n_spans for r in passages.collect()} == {0: 1, 1: 1, 2: 0, 3: 0}

    before = tables(spark)
    groups = near_duplicates(docs)
    assert len(tables(spark) - before) == 1
    assert {r.doc_id: r.component_id for r in groups.collect()} == {0: 0, 1: 0, 2: 2, 3: 2}
