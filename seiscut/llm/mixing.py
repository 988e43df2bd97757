"""Interleave sources towards target weights by Pfair scheduling.

The rows of a source are cut into blocks. With a weight w, the source's block
number i (from 0) is released at slot i / w and due at slot (i + 1) / w. Earliest
deadline first over many sources must be played through slot by slot. So sources
are scheduled as nested pairs, the two lightest first: within a pair each block
takes the slot in the middle of its window, where the partner leaves it free. That
slot follows from the block's number alone, and going up the pairs gives its slot
in the whole. Each pair adds at most half a block, less the further up it is, so a
source stays within ``MOST_OFF`` blocks of its exact share until one runs out.

No row is dropped or repeated: when a source runs out, its slots are skipped and
the others go on in proportion to their weights. One row per source with its pairs
is planned on the driver and broadcast.

Null sources are a source of their own. An empty table stays empty. Sources
without a given weight have weight 1.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscut.llm.numbering import positions
from seiscut.session import materialize

#: Blocks by which a source may differ from its share: half the sum of the inverse Fibonacci numbers, rounded up.
MOST_OFF = 1.7
#: Weights below this count as this.
LEAST_WEIGHT = 1e-100


def pairs(weights: Mapping[str, float]) -> dict[str, list[dict]]:
    """Pair up sources, always the two lightest; tells each source its ``share`` of every pair, innermost first."""
    waiting = [(max(w, LEAST_WEIGHT), s, [s]) for s, w in weights.items()]
    heapq.heapify(waiting)
    found: dict[str, list[dict]] = {s: [] for s in weights}
    while len(waiting) > 1:
        light, heavy = heapq.heappop(waiting), heapq.heappop(waiting)
        both = light[0] + heavy[0]
        for weight, _, members in (light, heavy):
            for s in members:
                found[s].append({"share": weight / both, "early": members is heavy[2]})
        heapq.heappush(waiting, (both, light[1], light[2] + heavy[2]))
    return found


def _slot(block: Column, above: Column) -> Column:
    """The slot of a source's block in the whole order, by way of its slots in all pairs."""

    def in_pair(number: Column, pair: Column) -> Column:
        middle = (number + 0.5) / pair["share"]
        return F.when(pair["early"], F.ceil(middle) - 1).otherwise(F.floor(middle)).cast("double")

    return F.aggregate(above, block.cast("double"), in_pair)


def _plan(spark: SparkSession, weights: Mapping[str, float]) -> DataFrame:
    rows = [{"source": s, "pairs": found} for s, found in pairs(weights).items()]
    kind = "array<struct<source string, pairs array<struct<share double, early boolean>>>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    source_col: str = "source",
    id_col: str = "doc_id",
    block_rows: int = 64,
) -> DataFrame:
    """Give every row its place in the mixed order: ``doc_id``, ``source``, ``mix_block`` and ``mix_position``.

    Without ``weights``, a source weighs the square root of its number of rows,
    which lifts small sources without flattening the mix. Within a source, rows
    keep the order of their ids. ``mix_block`` numbers the blocks from 0 without
    gaps; ``mix_position`` is ``mix_block * block_rows`` plus the place in the
    block, so positions ascend in the mixed order, with gaps after short blocks.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("name"))
    rows = rows.withColumn("source", F.coalesce(F.concat(F.lit("="), "name"), F.lit("null")))
    sizes = {(r["name"], r["source"]): r["count"] for r in rows.groupBy("name", "source").count().collect()}
    plan = _plan(docs.sparkSession, {s: n**0.5 if weights is None else weights.get(name, 1.0) for (name, s), n in sizes.items()})
    numbered = positions(rows, "source", ["doc_id"], "number").select(
        "doc_id", "name", "source", F.expr(f"number div {block_rows}").alias("block"), F.expr(f"number % {block_rows}").alias("place")
    )
    numbered = materialize(numbered)
    blocks = numbered.select("source", "block").distinct().join(F.broadcast(plan), "source")
    blocks = blocks.select(F.lit(0).alias("all"), "source", "block", _slot(F.col("block"), F.col("pairs")).alias("slot"))
    order = positions(blocks, "all", ["slot", "source", "block"], "mix_block").select("source", "block", "mix_block")
    position = F.col("mix_block") * block_rows + F.col("place")
    return numbered.join(order, ["source", "block"]).select("doc_id", F.col("name").alias("source"), "mix_block", position.alias("mix_position"))


def in_mixed_order(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, *, place_col: str | None = None, **options
) -> DataFrame:
    """The documents, columns unchanged, dealt out and sorted in the mixed order.

    Written as Parquet, the files follow each other in that order. Rows that
    share an id stand at the place of the first of them. With ``place_col``, a
    column of that name keeps each row's place for later steps.
    """
    id_col = options.get("id_col", "doc_id")
    places = mix_sources(docs, weights, **options).groupBy(F.col("doc_id").alias("_id")).agg(F.min("mix_position").alias("_place"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.join(places, F.col(id_col).eqNullSafe(F.col("_id")))
    dealt = placed.repartitionByRange(n, "_place").sortWithinPartitions("_place").drop("_id")
    return dealt.withColumnRenamed("_place", place_col) if place_col else dealt.drop("_place")
