"""I-Match fingerprints: hashes of the telling terms of a text.

Terms that occur in very many documents say little, and terms of a few
documents are mostly noise; the lexicon keeps those in between.  A text's
distinct lexicon terms, sorted, are hashed once for each of several
randomised subsets of the lexicon.  Subsets come in falling densities, so
that long and short texts alike have some that an edit leaves whole, and the
share of equal hashes tells how alike two texts are.

Terms are held as 64-bit hashes.  The lexicon travels as a bitmap of fixed
size that the queries carry as a constant: about one in ten foreign
terms passes it, the same ones for every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of all documents between which a term's document frequency must lie, and the least frequency.
RAREST, COMMONEST, LEAST_DOCUMENTS = 0.0002, 0.02, 2
BITMAP_BITS = 20
#: After the whole lexicon, subsets keep every second, fourth, eighth ... term; so many subsets of each density.
DENSITIES, SUBSETS = 10, 4


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text in lower case."""
    words = F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(words), F.xxhash64(F.lit("")))


def slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - BITMAP_BITS)


def lexicon(docs: DataFrame) -> str:
    """Bitmap of the terms in the frequency band over all of (text), as comma-separated 64-bit numbers.

    Its size is fixed by ``BITMAP_BITS``, whatever the number of documents.
    """
    counted = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    n = docs.count()
    kept = counted.where(F.col("count").between(max(LEAST_DOCUMENTS, RAREST * n), max(LEAST_DOCUMENTS, COMMONEST * n)))
    at = slot(F.col("term"))
    bits = kept.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(term, %d) & 63 as int))" % (64 - BITMAP_BITS))).alias("bits"))
    found = {row["word"]: row["bits"] for row in bits.collect()}
    return ",".join(str(found.get(i, 0)) for i in range(1 << (BITMAP_BITS - 6)))


def fingerprint(text: Column, bitmap: str) -> Column:
    """One hash for each lexicon subset; null where the text has no term in the subset.

    A text without lexicon terms is told by all its terms, one without words
    by itself, so equal texts, empty ones included, have equal fingerprints.
    """
    text = F.coalesce(text, F.lit(""))
    table = F.split(F.lit(bitmap), ",").cast("array<bigint>")
    known = lambda term: F.getbit(F.get(table, F.shiftright(slot(term), 6).cast("int")), (slot(term) % 64).cast("int")) == 1
    # Each step is an array's only element, so that the next one reads it without computing it anew.
    every = F.array(terms(text))
    chosen = F.transform(every, lambda all_terms: F.struct(all_terms.alias("all"), F.filter(all_terms, known).alias("known")))
    used = F.transform(chosen, lambda c: F.array_sort(
        F.when(F.size(c["known"]) > 0, c["known"]).when(F.size(c["all"]) > 0, c["all"]).otherwise(F.array(F.xxhash64(text)))))

    def halved(of: Column, series: int) -> Column:
        """Hashes of ever sparser subsets: each drops the terms whose next random bit is set."""

        def step(state: Column, bit: Column) -> Column:
            kept = F.filter(state["terms"], lambda term: F.getbit(F.xxhash64(term, F.lit(series)), bit) == 0)
            return F.get(F.transform(F.array(kept), lambda k: F.struct(
                k.alias("terms"), F.concat(state["hashes"], F.array(F.when(F.size(k) > 0, F.xxhash64(k)))).alias("hashes"))), 0)

        begin = F.struct(of.alias("terms"), F.array().cast("array<bigint>").alias("hashes"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(DENSITIES - 1)), begin, step, lambda state: state["hashes"])

    return F.get(F.transform(used, lambda of: F.concat(F.array(F.xxhash64(of)), *(halved(of, series) for series in range(SUBSETS)))), 0)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets in which either text has terms."""
    told = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    equal = F.aggregate(told, F.struct(F.lit(0).alias("same"), F.lit(0).alias("all")), lambda s, p: F.struct(
        (s["same"] + F.coalesce(p["a"] == p["b"], F.lit(False)).cast("int")).alias("same"), (s["all"] + 1).alias("all")))
    return F.get(F.transform(F.array(equal), lambda e: e["same"] / e["all"]), 0)


def written(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lower(F.hex(h)), F.lit("-"))), ".")
