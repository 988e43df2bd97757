"""Corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame.

Tokenizer files are taken from the folder that the environment variable
TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscut.llm.exact_dedup import exact_duplicates
from seiscut.llm.html_text import extract_main_text
from seiscut.llm.language_model import language_model_scores
from seiscut.llm.mixing import mix_sources
from seiscut.llm.near_dedup import near_duplicates
from seiscut.llm.order_minhash import fingerprints_with_edits
from seiscut.llm.packing import pack
from seiscut.llm.pattern_packing import pack_whole
from seiscut.llm.quality import quality_of_documents
from seiscut.llm.repeated_passages import remove_repeated_passages
from seiscut.llm.token_counts import tokens_by_section
from seiscut.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed split of documents by the checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every text and an edited version of it, to see how far edits and neighbours are told apart."""
    return fingerprints_with_edits(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every text; a fifth of the labels is held out from training."""
    held_out = _fold(5) == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    scored = quality_of_documents(docs, _table(spark, folder, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text by a language model; a seventh of the texts is held out from training."""
    return language_model_scores(_table(spark, folder, "documents"), _fold(7) != 2)


def section_token_counts(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Count the tokens of every line of every text, as they fall when whole texts are encoded."""
    return tokens_by_section(_table(spark, folder, "documents"), ranks or _tokenizer("byte_bpe_50k.tiktoken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack(_table(spark, folder, "documents"), tokenizer or _tokenizer("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Say what stays of every text without passages that occur elsewhere."""
    return remove_repeated_passages(_table(spark, folder, "documents")).drop("kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave all documents so that sources keep their target shares throughout."""
    return mix_sources(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts differ in white space only."""
    return exact_duplicates(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project all embeddings on their eight leading components, each scaled to unit variance."""
    return whiten(_table(spark, folder, "embeddings"))


def whole_document_windows(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into as few windows of 1,024 tokens as possible, cutting only longer ones."""
    return pack_whole(_table(spark, folder, "documents"), tokenizer or _tokenizer("byte_bpe_50k.json"))
