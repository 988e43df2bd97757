"""A Merkle tree over the documents of a dataset: one root digest that any row can be checked against.

Every document is a leaf, the digest of its fields. Within a group (its language, say)
leaves are ordered by id. Runs of ``FANOUT`` nodes become the nodes of the next level
until one is left, the group's subroot; subroots are combined in the same way into the
root. On every level each node fetches its siblings by equijoins: nodes in slot k of a
run, with their index shifted back by k, meet the whole run at its first index. The
node in slot zero emits the parent. No run has more than ``FANOUT`` nodes, so a
large group is spread like many small ones.

A document's proof is what stands before and after its own node on each level, up to the
root. Folding a digest through it gives the root again only if nothing has changed.

Nulls are told apart from empty values. The null group comes first. Repeated rows and
repeated ids are leaves each; ties in the id are ordered by digest. An empty table gives an
empty result. Columns that are not asked for are not read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.llm.numbering import positions
from seiscut.session import materialize

#: Nodes that one parent stands for.
FANOUT = 8
#: Fields of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A proof: for each level, the digests before and after the node in its run.
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of values as text, each with its length in bytes, so that no two lists of values read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after`` to nodes (``tree``, ``index``, ``digest``): the digests around them in their run."""
    slot = F.col("index") % FANOUT
    found = nodes.withColumn("first", F.col("index") - slot)
    for k in range(FANOUT):
        shifted = nodes.where(slot == k).select("tree", (F.col("index") - k).alias("first"), F.col("digest").alias(f"at{k}"))
        found = found.join(shifted.hint("merge"), ["tree", "first"], "left")
    before = F.concat(*[F.when(slot > k, F.col(f"at{k}")).otherwise("") for k in range(FANOUT)])
    after = F.concat(*[F.when(slot < k, F.coalesce(f"at{k}", F.lit(""))).otherwise("") for k in range(FANOUT)])
    return found.select(*nodes.columns, before.alias("before"), after.alias("after"))


def merkle_trees(leaves: DataFrame) -> DataFrame:
    """Build one tree for each value of ``tree`` over ``leaves`` with a dense ``index`` from 0 and a ``digest``.

    Returns the leaves with ``top``, the tree's last digest, and ``proof``; other columns stay.
    """
    sizes = materialize(leaves.groupBy("tree").agg(F.count("*").alias("of")))
    most = sizes.agg(F.max("of")).first()[0] or 0
    nodes = materialize(leaves.join(sizes, "tree"))
    levels = [nodes]
    while most > 1:  # a tree with one node left takes no part in further levels
        level = materialize(_with_siblings(levels[-1].where("of > 1")))
        parents = level.where(F.col("index") % FANOUT == 0).select(
            "tree",
            F.expr(f"index div {FANOUT}").alias("index"),
            F.sha2(F.concat("before", "digest", "after"), 256).alias("digest"),
            F.ceil(F.col("of") / FANOUT).alias("of"),
        )
        single = levels[-1].where("of = 1").withColumns({"before": F.lit(None).cast("string"), "after": F.lit(None).cast("string")})
        levels[-1] = level.unionByName(single)
        levels.append(materialize(parents))
        most = -(-most // FANOUT)
    known = levels[-1].withColumns({"top": F.col("digest"), "proof": F.lit(None).cast(PROOF)})
    for level in reversed(levels[:-1]):
        above = known.select("tree", F.col("index").alias("parent"), "top", "proof")
        joined = level.withColumn("parent", F.expr(f"index div {FANOUT}")).join(above.hint("merge"), ["tree", "parent"], "left")
        step = F.array(F.struct("before", "after")).cast(PROOF)
        known = joined.withColumns(
            {
                "top": F.when(F.col("of") > 1, F.col("top")).otherwise(F.col("digest")),
                "proof": F.when(F.col("of") > 1, F.concat(step, F.coalesce("proof", F.array().cast(PROOF)))),
            }
        )
    return known.select(*leaves.columns, "top", F.coalesce("proof", F.array().cast(PROOF)).alias("proof"))


def manifest(
    docs: DataFrame, *, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "lang", presented: Mapping[str, str] | None = None
) -> DataFrame:
    """The leaf, subroot, root and proof of every document, and whether the document still leads to the root.

    ``presented`` names, for fields that may have changed since, the columns that hold them as
    they are now. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root``, ``verified`` and ``proof``.
    """
    now = {**{f: f for f in fields}, **(presented or {})}
    # Groups keep their order by bytes behind a common first character; null has none and sorts first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"),
        F.col(id_col).alias("id"),
        leaf_digest(*[F.col(f) for f in fields]).alias("digest"),
        leaf_digest(*[F.col(now[f]) for f in fields]).alias("current"),
    )
    placed = materialize(merkle_trees(positions(leaves, "tree", ["id", "digest"], "index")))
    tops = placed.groupBy("tree").agg(F.first("top").alias("digest")).select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest")
    tops = positions(tops, "all", ["name"], "index").select(F.col("all").alias("tree"), "name", "index", "digest")
    upper = materialize(merkle_trees(tops).select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest")))
    proof = F.concat("proof", "rest")
    whole = placed.join(upper, "tree").select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "current", proof.alias("proof")
    )
    whole = whole.withColumn("folded_root", folded(F.col("current"), F.col("proof")))
    return whole.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), "proof",
    )
