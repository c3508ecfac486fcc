"""Runnable text jobs: each takes (spark, root) and reads its tables from that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import boilerplate, bpe, centroids, exact, language, packing, quality, simhash, substrings, toxicity
from retentio.llm.texts import read_table


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the near-duplicate group it belongs to, named by the smallest doc_id."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once all passages that stand anywhere else too are taken out."""
    left = substrings.without_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; held_out marks the rest."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.classify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document and decodes it again; digests of both tell whether two tokenizations agree."""
    encoded = bpe.encode(read_table(spark, root, "documents"))
    shown = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(shown, 256).alias("ids_sha256"))
    # The digests ride along in the key column, so ids and texts never meet in a join.
    carried = encoded.select(F.struct("doc_id", "n_tokens", "ids_sha256").alias("doc_id"), "ids")
    return bpe.decode(carried).select("doc_id.*", F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into training sequences; the digest stands for each piece's tokens."""
    pieces = packing.pack(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are fit for training: simple rules, then their likeness to those labelled as good."""
    trusted = read_table(spark, root, "labels").where("quality = 1")
    return quality.judge(read_table(spark, root, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return boilerplate.without_boilerplate(read_table(spark, root, "documents")).select("doc_id", "source", "text")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones; held_out marks the rest."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = toxicity.scores(docs, toxicity.fit(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_centroids(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, how tight it is, and a digest of its centroid."""
    made = centroids.cluster(read_table(spark, root, "embeddings"))
    shown = [(k, ",".join(map(str, c))) for k, c in enumerate(made.centroids)]
    inertia = made.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        F.broadcast(spark.createDataFrame(shown, "cluster int, centroid string")), "cluster").collect()
    # One row for each cluster.
    total = sum(r.cluster_inertia for r in inertia)
    clusters = spark.createDataFrame([(r.cluster, r.cluster_inertia, total, r.centroid) for r in inertia], "cluster int, cluster_inertia long, inertia long, centroid string")
    return made.assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all with its text, A-Z in either case."""
    return exact.copies(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
