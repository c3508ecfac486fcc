"""Document fingerprints by one-permutation MinHash, as DataFrame expressions.

Every word shingle is hashed once. The first bits of a hash choose one of
BINS bins, and each bin keeps its smallest hash. Bins that stay empty borrow
from a filled one, found by a fixed random walk of their own, so that two
texts borrow alike. Of each bin the lowest eight bits are stored; as unequal
hashes agree in them now and then, likeness is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.texts import let

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
# Steps of the random walk before an empty bin compares all filled ones.
STEPS = 12
GAPS = r"[\x20\x09-\x0D]+"
_VALUE_BITS = 64 - BIN_BITS
# The largest value of each bin, in the order of signed numbers; it stands for "empty".
_LARGEST = [(k << _VALUE_BITS) + (1 << _VALUE_BITS) - 1 for k in range(-BINS // 2, BINS // 2)]


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of WORDS words; a shorter text is one run."""
    def runs(words: Column) -> Column:
        return F.when(F.size(words) <= WORDS, F.array(F.xxhash64(words))).otherwise(
            F.transform(F.sequence(F.lit(1), F.size(words) - (WORDS - 1)), lambda k: F.xxhash64(F.slice(words, k, WORDS))))

    words = F.transform(F.array_remove(F.split(text, GAPS), ""), lambda w: F.xxhash64(w))
    return let(words, runs)


def fingerprint(text: Column) -> Column:
    """The packed bins of a text as hexadecimal digits, two for each bin."""
    def number(value: Column) -> Column:
        return F.shiftright(value, _VALUE_BITS)

    def smallest(ordered: Column) -> Column:
        # In sorted order a bin's smallest hash comes right after the bin before; no bin is missing.
        return F.filter(ordered, lambda h, k: F.coalesce(number(h) != number(F.get(ordered, k - 1)), F.lit(True)))

    largest = (1 << _VALUE_BITS) - 1

    def filled(bins: Column) -> Column:
        return F.transform(bins, lambda h: F.when(h.bitwiseAND(F.lit(largest)) != largest, h))

    def packed(bins: Column) -> Column:
        def whole(k: Column) -> Column:
            walk = [F.get(bins, F.pmod(F.xxhash64(k, F.lit(step)), F.lit(BINS)).cast("int")) for step in range(STEPS)]
            ranked = F.transform(F.filter(bins, lambda h: h.isNotNull()), lambda h: F.struct(F.xxhash64(k, number(h)).alias("rank"), h.alias("hash")))
            return F.coalesce(*walk, F.array_min(ranked)["hash"])

        low = F.transform(bins, lambda h, k: F.coalesce(h, whole(k)).bitwiseAND(F.lit((1 << STORED_BITS) - 1)))
        return F.lower(F.array_join(F.transform(low, lambda v: F.lpad(F.hex(v), 2, "0")), ""))

    ordered = F.sort_array(F.concat(shingle_hashes(text), F.lit(_LARGEST)))
    return let(let(let(ordered, smallest), filled), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprints."""
    pairs = F.arrays_zip(F.regexp_extract_all(a, F.lit(".."), F.lit(0)).alias("a"), F.regexp_extract_all(b, F.lit(".."), F.lit(0)).alias("b"))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / BINS
    chance = 2.0 ** -STORED_BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint of every whole text; null and wordless texts share the fingerprint of no words."""
    return docs.select("doc_id", fingerprint(F.coalesce(F.col("text"), F.lit(""))).alias("fingerprint"))
