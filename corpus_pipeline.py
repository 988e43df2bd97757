"""From raw documents to training sequences.

Each stage takes the documents that the one before kept and is written as Parquet
before the next one reads it. Poor texts go first, then exact copies, then near
copies; the rest is interleaved by source and packed into sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscut.llm.exact_dedup import exact_duplicates
from seiscut.llm.mixing import in_mixed_order
from seiscut.llm.near_dedup import near_duplicates
from seiscut.llm.packing import pack
from seiscut.llm.quality import quality_of_documents
from seiscut.session import materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts, learned from the ``labels`` table."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality_of_documents(docs, labels, added=("_quality_score", "_quality_label"))
    return scored.where("_quality_label = 1").select(*docs.columns)


def _one_of_each(docs: DataFrame, find: Callable[..., DataFrame]) -> DataFrame:
    """The row that each group of ``find`` keeps, columns unchanged.

    Rows are told apart by a key of their own, since ids may repeat: of a row that
    was loaded twice one stays, and another text under the same id is not lost.
    """
    keyed = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    gone = find(keyed, id_col="_row").where("not kept").select(F.col("doc_id").alias("_row"))
    return keyed.join(gone.hint("merge"), "_row", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space only."""
    return _one_of_each(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by three quarters of common shingles."""
    return _one_of_each(docs, near_duplicates)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that sources keep their target shares throughout; ``mix_position`` keeps the order."""
    return in_mixed_order(docs, place_col="mix_position")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences that follow the mixed order."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order_col="mix_position")


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
