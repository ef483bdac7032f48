"""Predefined reports over a folder containing the Parquet tables `documents`, `benchmark` and `labels`.

Each report applies one operator to the full text of every document and returns one row per document. Long
outputs are replaced with digests so that runs can be compared. Vocabulary files are loaded from
`TOKENIZER_DIR` by default.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge import paths
from rosterforge.errors import ConfigError
from rosterforge.llm import backoff, bpe, quality, secrets, toxicity
from rosterforge.llm.decontamination import find_contamination
from rosterforge.llm.near_duplicates import group_near_duplicates
from rosterforge.llm.phrase_dedup import remove_repeated_phrases
from rosterforge.llm.signatures import MinHash
from rosterforge.llm.suffix_dedup import remove_repeated_bytes
from rosterforge.llm.token_files import write_token_files
from rosterforge.scale.checkpoints import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{paths.literal(str(folder))}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env var."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    return find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        _joined_digest(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of the token ids and decoded bytes."""
    vocabulary = bpe.ByteBpe.from_file(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    return bpe.encode_and_decode(_read_documents(spark, folder), vocabulary).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        _joined_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score and offending sentences. Training holds out about 20% of labels."""
    documents = _read_documents(spark, folder)
    labels = read_table(spark, folder, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_model(documents, labels.filter(~is_held_out))
    sentences = F.transform(
        "sentences", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(sentences, ",").alias("offending_spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates at a similarity threshold of 0.85 and flag the document kept from each group."""
    return group_near_duplicates(
        _read_documents(spark, folder), MinHash(similarity=0.85)
    )


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to shared scratch storage, then read back each document's offset and checksum."""
    tokenizer_path = tokenizer_file(WORD_BPE_FILE, tokenizer_dir)
    files = write_token_files(
        _read_documents(spark, folder),
        new_scratch_path(spark, "tokens"),
        tokenizer_path,
        END_ID,
    )
    return files.documents(packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log score and perplexity using leave-one-out trigram counts."""
    return backoff.score_documents(_read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails either base rule, and whether it passes all rules."""
    documents = _read_documents(spark, folder)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality.apply_quality_rules(
        documents, quality.plan_cascade(documents), metric_names
    )
    metrics = quality.TextMetrics(
        F.col("text"), {name: F.col(name) for name in metric_names}
    )
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPEATED_PHRASES.rejects(
        metrics
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 20-word windows that also occur earlier."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_phrases(_read_documents(spark, folder))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of the pattern matches."""
    documents = _read_documents(spark, folder)

    def format_spans(*patterns: secrets.SecretPattern) -> Column:
        spans = F.filter(
            "secrets",
            lambda span: span["kind"].isin([pattern.name for pattern in patterns]),
        )
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return secrets.find_secrets(
        documents, secrets.train_model(secrets.generate_training_samples(documents))
    ).select(
        "doc_id",
        *(
            _size(format_spans(pattern)).alias(f"n_{pattern.name}")
            for pattern in secrets.SECRET_PATTERNS
        ),
        _joined_digest(format_spans(*secrets.SECRET_PATTERNS)).alias("base_sha256"),
        F.array_join(
            format_spans(*secrets.SECRET_PATTERNS, secrets.RANDOM_STRING_PATTERN), ","
        ).alias("spans"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _joined_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
