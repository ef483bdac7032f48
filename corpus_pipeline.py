"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret redaction and BPE.

Each stage takes the session, the previous stage's output and the input table directory. All stages except
the last preserve their input columns, including extra ones, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.llm import bpe, secrets
from rosterforge.llm.decontamination import drop_contaminated
from rosterforge.llm.near_duplicates import drop_near_duplicates
from rosterforge.llm.quality import drop_low_quality
from rosterforge.llm.queries import BYTE_BPE_FILE, read_table, tokenizer_file
from rosterforge.llm.signatures import MinHash
from rosterforge.scale.checkpoints import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, such as null or empty text. Rows are evaluated independently."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and all rows with a null id."""
    return drop_near_duplicates(docs, MinHash(similarity=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` if present. All rows are kept, and null text stays null."""
    redacted = secrets.redact_secrets(
        docs, secrets.train_model(secrets.generate_training_samples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a round-trip flag per row. Null text has no tokens."""
    tokenizer = bpe.ByteBpe.from_file(tokenizer_file(BYTE_BPE_FILE))
    decoded = bpe.encode_and_decode(docs.select("doc_id", "text"), tokenizer)
    return decoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded").cast("string") == F.coalesce("text", F.lit(""))).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
