"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.llm import divergence, jobs, language, packing, secrets, simhash
from fraudlake.session import staged


#: Share of familiar words under which a text counts as written in a language that no document is labelled with.
LEAST_FAMILIAR = 0.8
#: Texts of fewer characters have too few words for that share to tell.
LEAST_CHARS = 200


def _wrapped(docs: DataFrame) -> DataFrame:
    """The documents as one column, ``doc``, so that no result takes the place of a column of theirs."""
    return docs.select(F.struct("*").alias("doc"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language, and note it where it was missing."""
    found = language.predict_language(_wrapped(docs), language.fit(docs), text_col="doc.text")
    familiar = (F.col("familiar") >= LEAST_FAMILIAR) | (F.length("doc.text") < LEAST_CHARS)
    sure = (F.col("score") >= 0.5) & familiar
    known = found.filter((F.col("lang_pred") != language.UNDETERMINED) & sure)
    return known.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred")).alias("doc")).select("doc.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or don't read like their language."""
    judged = divergence.quality_rules(_wrapped(docs), divergence.references(docs), text_col="doc.text")
    return judged.filter("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: that with the smallest id, null ids last."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    keyed = staged(docs.select(F.struct("*").alias("doc"), order.alias("row_key")), "keyed-documents")
    groups = simhash.near_duplicates(keyed, id_col="row_key", text_col="doc.text", shingle_words=4, max_bits=4)
    first = groups.filter(F.col("row_key") == F.col("component_id")).select("row_key.row")
    return keyed.join(first, F.col("row_key.row") == F.col("row"), "left_semi").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, with the token ids of every piece."""
    # Whole-number ids beside null ones would pass through floats, so they travel as text.
    texts = docs.select(F.col("doc_id").cast("string"), "text")
    pieces = packing.pack_sequences(texts, jobs.tokenizer_path("word_bpe_49k.json"))
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each works on the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
