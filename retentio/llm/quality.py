"""Quality rules for documents, as DataFrame expressions.

Simple counts refuse texts that are too short or repeat themselves. The rest
are judged by what they are made of: hashed single words and word pairs are
counted once in a trusted part of the corpus and once in all of it, and a
document stays if, per n-gram, it is not too much less likely under the
trusted counts than under the raw ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.texts import let
from retentio.session import bounded_broadcast

GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Words and runs of signs are n-grams of their own, so that stray signs count.
TOKENS = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
BUCKETS = 4096
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Natural logarithm per n-gram; a document at the threshold or above stays.
LEAST_RATIO = -0.25
# Imagined n-grams, spread as in the raw corpus, that the trusted counts start from.
PRIOR = 10_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAPS), "")


def repeated_words(found: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more, the first occurrence included."""
    windows = F.when(F.size(found) < WINDOW, F.array().cast("array<bigint>")).otherwise(
        let(F.transform(found, lambda w: F.xxhash64(w)),
            lambda hashes: F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda k: F.xxhash64(F.slice(hashes, k, WINDOW)))))

    def same_as_neighbour(ordered: Column):
        return lambda x, k: (x["hash"] == F.get(ordered, k - 1)["hash"]) | (x["hash"] == F.get(ordered, k + 1)["hash"])

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        repeated = let(placed, lambda ordered: F.filter(ordered, lambda x, k: F.coalesce(same_as_neighbour(ordered)(x, k), F.lit(False))))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(starts, covered))

    return let(windows, count)


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, text and the counts that the simple rules need; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.select("doc_id", text.alias("text"))

    def counts(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_words"), F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            repeated_words(found).alias("n_repeat_words"))

    return docs.select("doc_id", "text", let(words(F.col("text")), counts).alias("counted"), let(
        lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    ).select("doc_id", "text", "counted.*", "n_symbols", "n_dup_lines")


def ngrams(text: Column) -> Column:
    """The hashed tokens and token pairs of a text, repeats included."""
    def grams(tokens: Column) -> Column:
        pairs = F.transform(tokens, lambda t, k: F.xxhash64(t, F.get(tokens, k + 1)))
        singles = F.transform(tokens, lambda t: F.xxhash64(t))
        return F.transform(F.concat(singles, pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))

    return let(F.regexp_extract_all(F.lower(text), F.lit(TOKENS), F.lit(0)), grams)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each hashed n-gram, how much likelier it is in the trusted documents (their doc_id) than in all."""
    marks = bounded_broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)))
    grams = docs.where("text is not null").join(marks, "doc_id", "left").select("trusted", F.explode(ngrams(F.col("text"))).alias("gram"))
    # One row per hashed n-gram, BUCKETS at most.
    counts = {r.gram: (r.raw, r.own) for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("own")).collect()}
    raw, own = (sum(c[k] for c in counts.values()) for k in (0, 1))
    ratios = []
    for gram in range(BUCKETS):
        usual = (counts.get(gram, (0, 0))[0] + 1) / (raw + BUCKETS)
        ratios.append(math.log((counts.get(gram, (0, 0))[1] + PRIOR * usual) / (own + PRIOR) / usual))
    return ratios


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Measures, log_ratio (per n-gram), base_failed and kept of every whole text: doc_id, n_words, word_chars, n_symbols, n_dup_lines, ...

    trusted names the doc_ids of trusted documents; with none, n-grams say nothing
    and only the simple rules count. Texts without n-grams have log_ratio 0 (and
    fail for want of words). Repeated rows are judged each.
    """
    ratios = F.lit(log_ratios(docs, trusted))
    scored = measures(docs).withColumn("log_ratio", let(ngrams(F.col("text")), lambda grams: F.when(F.size(grams) == 0, F.lit(0.0)).otherwise(
        F.aggregate(grams, F.lit(0.0), lambda total, gram: total + F.get(ratios, gram)) / F.size(grams))))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.drop("text").withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= LEAST_RATIO))
