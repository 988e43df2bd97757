"""Document fingerprints by Order MinHash, sensitive to the order of a text as edit distance is.

The k-mers are pairs of neighbouring words, each with the number of its earlier
occurrences in the text. For every component of the signature a hash function of
its own selects the two smallest of all k-mers of the text, which are put back in
text order and hashed together.

Null texts count as empty. All texts without words share one fingerprint, and a
text of one word has that word as its only k-mer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.llm.numbering import successors
from seiscut.session import materialize

#: Components of a signature.
COMPONENTS = 24


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _kmers(text: Column) -> Column:
    for c in "\n\t\r\x0b\f":
        text = F.replace(text, F.lit(c), F.lit(" "))
    words = F.filter(F.split(text, " "), lambda w: w != "")

    def pairs(w: Column) -> Column:
        n = F.size(w)
        return F.when(n < 2, F.transform(w, lambda x: F.xxhash64(x))).otherwise(
            F.zip_with(F.slice(w, 1, F.greatest(n - 1, F.lit(0))), F.slice(w, 2, F.greatest(n - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))
        )

    return _let(words, pairs)


def _by_hash(kmers: Column) -> Column:
    """Places of the k-mers in the text, equal ones side by side and in text order.

    Each place fills the low bits of its k-mer's hash, as many as the text needs, so
    that plain integers are sorted. Returns ``places`` and ``starts``, the indices in
    it at which another k-mer begins.
    """

    def with_mask(mask: Column) -> Column:
        packed = F.transform(kmers, lambda h, i: h.bitwiseOR(mask) - mask + i)

        def split(s: Column) -> Column:
            def begins(x: Column, p: Column) -> Column:
                return F.when((p == 0) | (x.bitwiseOR(mask) != F.get(s, p - 1).bitwiseOR(mask)), p)

            return F.struct(
                F.transform(s, lambda x: x.bitwiseAND(mask).cast("int")).alias("places"),
                F.array_compact(F.transform(s, begins)).alias("starts"),
            )

        return _let(F.sort_array(packed), split)

    return _let(F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(kmers)))) - 1, with_mask)


def _numbered(kmers: Column) -> Column:
    """Hash every k-mer with the number of its earlier occurrences: ``hashes`` and their ``places`` in the text."""

    def number(s: Column) -> Column:
        def occurrences(start: Column, k: Column) -> Column:
            return F.sequence(F.lit(0), F.coalesce(F.get(s["starts"], k + 1), F.size(kmers)) - start - 1)

        numbers = F.flatten(F.transform(s["starts"], occurrences))
        hashes = F.zip_with(s["places"], numbers, lambda i, n: F.xxhash64(F.get(kmers, i), n))
        return F.struct(hashes.alias("hashes"), s["places"].alias("places"))

    return _let(_by_hash(kmers), number)


def signature(text: Column) -> Column:
    """The Order MinHash signature of a text as an array of ``COMPONENTS`` integers."""

    def select(kmers: Column) -> Column:
        hashes, places = kmers["hashes"], kmers["places"]

        def chosen(a: Column, b: Column) -> Column:
            swap = F.get(places, a) > F.get(places, b)
            return F.hash(F.get(hashes, F.when(swap, b).otherwise(a)), F.get(hashes, F.when(swap, a).otherwise(b)))

        def place_of(ranks: Column, rank: Column) -> Column:
            return (F.array_position(ranks, rank) - 1).cast("int")

        def two_smallest(ranks: Column) -> Column:
            def second(least: Column) -> Column:
                rest = F.coalesce(F.array_min(F.array_remove(ranks, least)), least)
                return _let(place_of(ranks, least), lambda a: _let(place_of(ranks, rest), lambda b: chosen(a, b)))

            return _let(F.array_min(ranks), second)

        return F.transform(
            F.sequence(F.lit(1), F.lit(COMPONENTS)), lambda j: _let(F.transform(hashes, lambda g: F.xxhash64(g, j)), two_smallest)
        )

    return _let(_let(_kmers(F.coalesce(text, F.lit(""))), _numbered), select)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components of two signatures."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(COMPONENTS))


def as_text(sig: Column) -> Column:
    """A signature as lowercase hex, eight digits a component."""
    return F.lower(F.array_join(F.transform(sig, lambda v: F.lpad(F.hex(v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a heavily edited version of it, and compare it with the next document.

    In the edited text the last quarter of the code points is replaced by as many
    from the start of the next document by ascending id (the first follows the
    last). Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Rows that share an
    id share the next document, and are represented to the one before by the
    smallest of their texts.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n"))
    chain = materialize(successors(sizes, "doc_id"))
    before = chain.select(F.col("next_doc_id").alias("_id"), F.col("doc_id").alias("user"), F.floor(F.col("n") / 4).cast("int").alias("wanted"))
    links = chain.select("doc_id", "next_doc_id").join(before, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    linked = texts.join(links.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    heads = linked.groupBy(F.col("user").alias("_id")).agg(F.min(F.expr("substring(text, 1, wanted)")).alias("head"))
    both = linked.select("doc_id", "next_doc_id", "text").join(heads, F.col("doc_id").eqNullSafe(F.col("_id")))
    n = F.char_length("text")
    edited = F.expr(
        "concat(substring(text, 1, char_length(text) - char_length(text) div 4), substring(head, 1, cast(char_length(text) div 4 as int)))"
    )
    signed = materialize(
        both.select("doc_id", "next_doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited")).select(
            "doc_id",
            "next_doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            signature(F.col("text")).alias("sig"),
            signature(F.col("edited")).alias("edited_sig"),
        )
    )
    following = signed.groupBy(F.col("doc_id").alias("_id")).agg(F.min("sig").alias("next_sig"))
    return signed.join(following, F.col("next_doc_id").eqNullSafe(F.col("_id"))).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("sig")).alias("fingerprint"),
        as_text(F.col("edited_sig")).alias("edited_fingerprint"),
        likeness(F.col("sig"), F.col("edited_sig")).alias("near_edited"),
        likeness(F.col("sig"), F.col("next_sig")).alias("near_next"),
    )
