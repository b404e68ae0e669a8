"""Named jobs of the corpus operators, each a function of (spark, folder) over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm import (
    attention_quality,
    byte_bpe,
    contamination,
    context_tree,
    divergence,
    language,
    packing,
    product_quantization,
    secrets,
    simhash,
    source_divergence,
)

#: Pre-tokens of the byte-level vocabularies: contractions, words, numbers, other runs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, for jobs that return much for each of them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 0 of 5."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    weights = attention_quality.fit(docs.join(labels.filter(_fold("doc_id", 5) != 0), "doc_id"))
    held_out = docs.withColumn("held_out", _fold("doc_id", 5) == 0)
    return (
        attention_quality.score_quality(held_out, weights)
        .drop("text")
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from the rows outside fold 0 of 10."""
    _small_batches(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold("doc_id", 10) == 0).alias("held_out"))
    model = context_tree.fit(docs.filter(~F.col("held_out")))
    scores = context_tree.score(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the rows outside fold 2 of 4."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(_fold("doc_id", 4) != 2))
    held_out = docs.select("doc_id", "text", (_fold("doc_id", 4) == 2).alias("held_out"))
    return language.predict_language(held_out, model).drop("text")


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as pieces of training sequences of 2048 tokens, with a CRC-32 of each piece's ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.pack_sequences(docs, tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_bpe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests of both."""
    tokens = byte_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    _small_batches(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", byte_bpe.round_trip(F.col("text"), tokens, SPLIT_PATTERN).alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it reads like its language."""
    docs = _table(spark, folder, "documents")
    judged = divergence.quality_rules(docs.select("doc_id", "text"), divergence.references(docs)).drop("text")
    distances = ["class_distance", "word_distance"]
    return judged.select(*(c for c in judged.columns if c not in distances), *distances)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: four-word shingles, fingerprints linked at four differing bits or fewer."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked to others of their label at a cosine of 0.98 or more."""
    return product_quantization.near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.98)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs)
    base = F.filter("findings", lambda x: x["rank"] < len(secrets.BASE_RULES))

    def joined(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in secrets.BASE_RULES),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of every source's word use from the other sources of its language, and its 50 foremost terms."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words they share with benchmark items in windows of ten, and a digest of the items' ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, _table(spark, folder, "benchmark")).withColumn("n_hit", contamination.hit_words(F.col("found.spans")))
    return found.select(
        "doc_id",
        "found.n_words",
        "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
