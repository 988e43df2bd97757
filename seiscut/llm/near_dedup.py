"""Near duplicates by SuperMinHash signatures, banding, verification and union-find.

A document is the set of its distinct five-word shingles (the whole word sequence
if shorter), A-Z lowered. SuperMinHash gives each shingle a random permutation of
the signature's slots; its rank in slot order correlates the slots, which lowers
the variance, and a document is finished as soon as no later rank can lower any
slot. Documents that agree in a band of slots may be alike. Such pairs are
compared on their full sets, so a link is never an estimate.

Documents with equal word sequences are one node of the search. In each band
group, all are first compared with the member that has most company over all its
bands, typically the common source of a family of copies, so a family of n copies
costs about n comparisons, not n squared. Where a group stays apart, its documents
may share a passage without being alike. Two sets that are alike must also meet
early when shingles are ordered from rare to frequent, by exact counts. So only
documents that share such an early shingle and are not yet linked are candidates,
and a passage that many unlike texts share brings none. Of these, each document is first compared with its
closest; what that links needs no other comparison. This leaves out no component.

Before texts are read for a comparison, bit maps of the two sets (the parity of
the shingles that fall on each bit) give a lower bound of their difference.

At a similarity of exactly 0.75 a pair shares no band with a chance of five in a
million. Null and empty texts have no shingles and no links. Rows that share an
id count as one document, whose links are those of all its texts. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seiscut.llm.components import connected_components
from seiscut.llm.words import Block, blocks, mix, words
from seiscut.session import materialize, outcome_of, ship_package

SHINGLE = 5
BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS
#: Two documents are linked from this share of common shingles, in percent.
PERCENT = 75
#: Shingles whose permutations are held at once, which bounds the memory of very long texts too.
CHUNK = 1 << 15
#: 64-bit words of the bit map of a set.
MAP_WORDS = 16

_RANK = np.uint64(56)
_NONE = np.uint64(2**64 - 1)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every document of a block, sorted: hashes, number per document, sequence hash."""
    w = words(block)
    first = np.concatenate(([0], np.cumsum(w.counts)))
    n = max(len(w.hashes) - SHINGLE + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        runs += mix(w.hashes[k : k + n], k + 2)
    runs = mix(runs)
    sets, whole = [], np.zeros(len(block), np.uint64)
    for i, count in enumerate(w.counts.tolist()):
        own = w.hashes[first[i] : first[i] + count]
        if count:
            whole[i] = mix(np.cumsum(mix(own, 9)), 10).sum(dtype=np.uint64)
        if count >= SHINGLE:
            sets.append(np.unique(runs[first[i] : first[i] + count - SHINGLE + 1]))
        else:
            sets.append(mix(whole[i : i + 1], count) if count else runs[:0])
    return (np.concatenate(sets) if sets else runs[:0]), np.array([len(s) for s in sets], np.int64), whole


def superminhash(hashes: np.ndarray, counts: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures (one row per document) of sets given one after the other."""
    out = np.full((len(counts), slots), _NONE)
    doc = np.repeat(np.arange(len(counts)), counts)
    for k in range(0, len(hashes), CHUNK):
        own = doc[k : k + CHUNK]
        part = out[own[0] : own[-1] + 1]
        np.minimum(part, _lowest(hashes[k : k + CHUNK], own - own[0], len(part), slots), out=part)
    return out


def _lowest(hashes: np.ndarray, doc: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    """The least value of every slot over the given shingles of each document."""
    out = np.full((n_docs, slots), _NONE)
    flat = out.reshape(-1)
    order = None
    for rank in range(slots):
        other = rank + (mix(hashes, 100 + rank) % np.uint64(slots - rank)).astype(np.intp)
        if rank == 0:
            place = first = other
        else:
            at = np.arange(len(hashes))
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint16), (len(hashes), 1))
                order[at, 0], order[at, first] = first, 0
            place = order[at, other].astype(np.intp)
            order[at, other] = order[at, rank]
        value = np.uint64(rank) << _RANK | mix(hashes, 300 + rank) >> np.uint64(8)
        np.minimum.at(flat, doc * slots + place, value)
        # Later ranks give larger values: a document is done once all slots are filled.
        going = (out.max(1) == _NONE)[doc]
        if not going.any():
            break
        if not going.all():
            hashes, doc, first = hashes[going], doc[going], first[going]
            order = None if order is None else order[going]
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            hashes, counts, whole = shingles(block)
            slots = superminhash(hashes, counts).reshape(len(block), BANDS, ROWS)
            bands = np.zeros((len(block), BANDS), np.uint64)
            for r in range(ROWS):
                bands = mix(bands + slots[:, :, r], r)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64), 50).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * BANDS, bands.reshape(-1))
            bit = np.repeat(np.arange(len(block)), counts) * 64 * MAP_WORDS + (hashes >> np.uint64(32)).astype(np.int64) % (64 * MAP_WORDS)
            odd = np.bincount(bit, minlength=len(block) * 64 * MAP_WORDS) % 2
            maps = np.packbits(odd.astype(bool)).view(np.int64)
            maps = pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * MAP_WORDS, maps)
            ids = batch.column("doc_id").slice(block.first_row, len(block))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts), pa.array(whole.view(np.int64)), lists, maps], ["doc_id", "n_shingles", "whole", "bands", "map"]
            )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            hashes, counts, whole = shingles(block)
            ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
            own = [batch.column(c).slice(block.first_row, len(block)) for c in ("doc_id", "root")]
            columns = [*own, pa.array(whole.view(np.int64)), pa.array(counts), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "root", "whole", "n", "shingles"])


def _meeting(texts: DataFrame) -> DataFrame:
    """Pairs of documents from different components whose sets may be alike by what they share in rare shingles.

    ``texts`` has ``doc_id``, ``root`` and ``text``. Every set is put in one common
    order: shingles that no other component has, then from rare to frequent. Two sets
    of n and m shingles are alike only if 3/7 (n + m) of them are common, and those
    all stand behind the first common one. So that one lies in the first seventh of
    the smaller set and in the first quarter of the larger one.
    """
    schema = "doc_id long, root long, whole long, n long, shingles array<long>"
    each = materialize(texts.mapInArrow(_shingled, schema)).withColumn("shingle", F.explode("shingles")).drop("shingles")
    holders = each.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("root").alias("low"), F.max("root").alias("high"))
    crossing = each.join(holders.where("low <> high").select("shingle", "holders"), "shingle")
    # Counted from the end, places need no rows for the shingles that come first.
    from_end = Window.partitionBy("doc_id", "whole").orderBy(F.desc("holders"), F.desc("shingle"))
    placed = crossing.withColumn("rest", F.dense_rank().over(from_end)).where(f"100 * rest >= {PERCENT} * n")
    placed = materialize(placed.select("shingle", "doc_id", "root", "n", "rest").distinct())
    # Within a shingle, documents of its largest component are compared with the others only.
    sizes = placed.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("top"), F.count("*").alias("roots")).where("roots > 1")
    larger = placed.join(main.select("shingle", F.col("top.root").alias("main")), "shingle")
    smaller = larger.where(f"{100 + PERCENT} * rest >= {2 * PERCENT} * n").select(
        "shingle", "main", *[F.col(c).alias(f"{c}_x") for c in ("doc_id", "root", "n", "rest")]
    )
    met = (
        smaller.where("root_x <> main").drop("main").join(larger.drop("main"), "shingle"),
        smaller.where("root_x = main").drop("main").join(larger.where("root <> main").drop("main"), "shingle"),
    )
    alike = (
        f"root <> root_x and (n_x < n or n_x = n and doc_id_x < doc_id) and 100 * n_x >= {PERCENT} * n "
        f"and {100 + PERCENT} * least(rest_x, rest) >= {PERCENT} * (n_x + n)"
    )
    ends = F.least("doc_id_x", "doc_id").alias("a"), F.greatest("doc_id_x", "doc_id").alias("b")
    return met[0].where(alike).select(*ends).unionByName(met[1].where(alike).select(*ends)).distinct()


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for block in blocks(column):
        hashes, counts, _ = shingles(block)
        yield from np.split(hashes, np.cumsum(counts)[:-1])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = np.zeros(len(batch), bool)
        for i, (a, b) in enumerate(zip(_sets(batch.column("text_a")), _sets(batch.column("text_b")), strict=True)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            alike[i] = common > 0 and 100 * common >= PERCENT * (len(a) + len(b) - common)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike))


def _possible(pairs: DataFrame, maps: DataFrame) -> DataFrame:
    """Of the pairs, those that may be alike by size and bit map, with the least ``difference`` of their sets."""
    a = maps.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("map").alias("map_a"))
    b = maps.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("map").alias("map_b"))
    bits = F.zip_with("map_a", "map_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    difference = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    sized = pairs.join(a, "a").join(b, "b").where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
    alike = (100 + PERCENT) * F.col("difference") <= (100 - PERCENT) * (F.col("n_a") + F.col("n_b"))
    return sized.withColumn("difference", difference).where(alike).select("a", "b", "difference")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs, those whose full sets are alike."""
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return materialize(pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_compared, "a long, b long"))


def _stars(found: DataFrame) -> DataFrame:
    """Components as links from each node to its root, which stand for all links that made them."""
    return found.select(F.col("node").alias("a"), F.col("root").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by 75 % of common shingles.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that its links reach, its own included) and ``kept``, true
    for the document that gives the component its id.
    """
    ship_package(docs.sparkSession)
    # Signatures, shingles and texts of candidates take far more room than the result.
    return outcome_of(lambda: _grouped(docs, id_col, text_col))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    signed = materialize(source.mapInArrow(_signed, "doc_id long, n_shingles long, whole long, bands array<long>, map array<long>"))

    filled = signed.where("n_shingles > 0")
    copies = filled.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"))
    same = filled.join(copies, ["whole", "n_shingles"])
    nodes = same.where("doc_id = first").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = nodes.groupBy("band").agg(F.count("*").alias("company")).where("company > 1")
    met = materialize(nodes.join(shared, "band").distinct())

    company = met.groupBy("doc_id").agg(F.sum("company").alias("met"))
    central = met.join(company, "doc_id").groupBy("band").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("id"))).alias("top"))
    centres = materialize(central.select("band", (-F.col("top.id")).alias("centre")))
    texts = materialize(source.join(met.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"))

    def pair(a: str, b: str):
        return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")

    tried = materialize(met.join(centres, "band").where("doc_id <> centre").select(*pair("doc_id", "centre")).distinct())
    maps = signed.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").distinct()
    links = _links(_possible(tried, maps), texts)

    found = connected_components(links)
    grouped = met.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    grouped = materialize(grouped.select("band", "doc_id", "root"))
    parted = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    open_docs = grouped.join(parted, "band").select("doc_id", "root").distinct()
    open_pairs = _meeting(texts.join(open_docs, "doc_id")).join(tried, ["a", "b"], "left_anti")
    left = materialize(_possible(open_pairs, maps))
    closest = [left.groupBy(end).agg(F.min(F.struct("difference", "a", "b")).alias("pair")).select("pair.a", "pair.b") for end in "ab"]
    chosen = materialize(closest[0].union(closest[1]).distinct())
    found = connected_components(_stars(found).unionByName(_links(chosen, texts)))
    for end in "ab":
        root = found.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        left = left.join(root, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    left = materialize(left.where("root_a <> root_b").select("a", "b").join(chosen, ["a", "b"], "left_anti"))
    identical = same.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    final = connected_components(_stars(found).unionByName(_links(left, texts)).unionByName(identical))
    root = F.coalesce("root", "doc_id")
    return signed.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", root.alias("component_id"), (root == F.col("doc_id")).alias("kept")
    )
