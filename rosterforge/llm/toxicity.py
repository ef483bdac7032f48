"""Score toxicity per sentence using only document-level labels (multiple-instance learning).

A sentence's score is a logistic function of its words and their prefixes. A document is toxic if any of its
sentences is: 1 - (1 - p1)(1 - p2)... (noisy-OR). Fitting this to the document labels attributes each label to
the sentences that explain it, so the same model also locates the toxic sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm import arrays
from rosterforge.llm.batches import (
    Columns,
    add_columns,
    select_id_and_text,
    rebatch_by_size,
    text_or_empty,
)
from rosterforge.llm.words import LETTERS_AND_DIGITS, Words
from rosterforge.scale.checkpoints import materialize
from rosterforge.scale.joins import union_by_name

SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 32 << 20

# Prefix features let a word's inflections and compounds share its weight.
_PREFIX_BYTES = (4, 5, 6, 7, 8)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
# A feature is selected only if a G-test finds it overrepresented in toxic documents (p < 0.001).
_MIN_G_STATISTIC = 10.83
# L1 penalty for a feature at the minimum G statistic. It scales with the inverse square of the statistic.
_PENALTY = 3.0
# Noisy-OR leak: the fraction of documents labelled toxic regardless of their text, attributed to no sentence.
_LEAK = 0.01
# Logit of a sentence with no features. Low enough that even a very long document of them scores low.
_BIAS = -13.0
_STEPS, _STEP_SIZE, _DAMPING = 300, 0.2, 1.0
_SCORES = "score double, sentences array<struct<start int, end int, score double>>"


class _Sentences:
    """Sentence boundaries for a batch of texts, split on `.`, `!`, `?` and line breaks."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, LETTERS_AND_DIGITS)
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[words.offsets] = True
        is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(_ENDS_SENTENCE[words.data]))
        ] = True
        self.word_offsets = np.flatnonzero(is_boundary)
        self.rows = arrays.find_row_indices(words.offsets, self.word_offsets[:-1])

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature hashes and their sentence indices for each feature type."""
        words = self.words
        sentence_ids = arrays.lengths_to_row_indices(np.diff(self.word_offsets))
        yield words.hashes, sentence_ids
        prefixes = words.prefixes(8)
        lengths = words.ends - words.starts
        for size in _PREFIX_BYTES:
            has_prefix = lengths >= size
            prefixes = prefixes[has_prefix]
            lengths = lengths[has_prefix]
            sentence_ids = sentence_ids[has_prefix]
            yield arrays.mix64(prefixes << 64 - 8 * size), sentence_ids

    def known_features(self, index: arrays.HashIndex) -> np.ndarray:
        """Return the occurrences of indexed features as two rows: feature indices and sentence indices."""
        lookups = (
            (index.find(hashes), sentence_ids)
            for hashes, sentence_ids in self.features()
        )
        return np.hstack(
            [[ids[ids >= 0], sentence_ids[ids >= 0]] for ids, sentence_ids in lookups]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model. Weights are non-negative, so benign words cannot offset toxic ones."""

    features: arrays.HashIndex
    weights: np.ndarray

    def score(self, texts: pa.Array, sentence_threshold: float) -> Columns:
        """Return each text's score and its sentences that score at least `sentence_threshold`."""
        sentences = _Sentences(texts)
        feature_ids, sentence_ids = sentences.known_features(self.features)
        logits = _BIAS + np.bincount(
            sentence_ids, self.weights[feature_ids], len(sentences.rows)
        )
        hazards = np.logaddexp(0, logits)
        toxic_ids = np.flatnonzero(
            _hazard_to_probability(hazards) >= sentence_threshold
        )
        bounds = sentences.word_offsets
        spans = sentences.words.character_spans(
            bounds[toxic_ids], bounds[toxic_ids + 1]
        )
        offsets = np.searchsorted(sentences.rows[toxic_ids], np.arange(len(texts) + 1))
        return {
            "score": _hazard_to_probability(
                np.bincount(sentences.rows, hazards, len(texts))
            ),
            "sentences": arrays.struct_lists(
                offsets, **spans, score=_hazard_to_probability(hazards[toxic_ids])
            ),
        }


def train_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `toxic` 0 or 1), sampling documents by a hash of the id.

    The sample is capped at `sample_documents` full texts and `sample_bytes` of text, with half for each class.
    Rows with a null id or label are ignored, duplicate rows count once, and a document with conflicting labels
    is treated as toxic. Without any toxic examples, all scores are near 0.
    """
    sample = list(
        rebatch_by_size(
            _collect_training_sample(
                documents, labels, sample_documents, sample_bytes
            ).to_batches(),
            "text",
        )
    )
    is_toxic = np.array(
        [label for batch in sample for label in batch["is_toxic"].to_pylist()], bool
    )
    features, g_statistics = _select_features(sample, is_toxic.mean() if sample else 0)
    index = arrays.HashIndex(features)

    occurrences = np.zeros((2, 0), np.int64)
    doc_indices = np.zeros(0, np.int64)
    doc_offset = 0
    for batch in sample:
        sentences = _Sentences(batch["text"])
        occurrences = np.hstack(
            [occurrences, sentences.known_features(index) + [[0], [len(doc_indices)]]]
        )
        doc_indices = np.append(doc_indices, sentences.rows + doc_offset)
        doc_offset = doc_offset + len(batch)
    return ToxicityModel(
        index, _fit_weights(*occurrences, doc_indices, is_toxic, g_statistics)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `sentences` (`start`, `end` and `score` of each toxic sentence).

    Offsets are in code points and `end` is exclusive. Each row is scored independently, using only its full text.
    A text that is null or has no words scores 0.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        return broadcast_model.value.score(texts, sentence_threshold)

    return add_columns(documents, text_or_empty(), score_batch, _SCORES)


def _collect_training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect a sample stratified by label, within the document and byte limits.

    Ids are sampled first and sizes are fetched before texts, so the full corpus is never shuffled or collected.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), "toxic"
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("is_toxic")
    )
    doc_labels = doc_labels.withColumn("lot", F.xxhash64("doc_id"))

    def sample_per_label(df: DataFrame) -> DataFrame:
        strata = (df.filter(F.col("is_toxic") == label) for label in (False, True))
        return union_by_name(
            stratum.orderBy("lot").limit(max_documents // 2) for stratum in strata
        )

    sampled = (
        select_id_and_text(documents)
        .join(F.broadcast(sample_per_label(doc_labels)), "doc_id")
        .distinct()
    )
    candidates = sampled.withColumns(
        {"lot": F.xxhash64("doc_id", "text"), "size": F.octet_length("text")}
    )
    candidates = materialize(candidates.filter(F.col("size") <= max_bytes // 2))
    remaining_bytes = dict.fromkeys((False, True), max_bytes // 2)
    hash_cutoffs = dict.fromkeys((False, True))
    for sample_hash, label, size in sorted(
        sample_per_label(candidates.select("lot", "is_toxic", "size")).collect()
    ):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            hash_cutoffs[label] = sample_hash
    hash_cutoff = F.when(F.col("is_toxic"), F.lit(hash_cutoffs[True])).otherwise(
        F.lit(hash_cutoffs[False])
    )
    return candidates.filter(F.col("lot") <= hash_cutoff).toArrow().sort_by("lot")


def _select_features(
    sample: list[pa.RecordBatch], toxic_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly overrepresented in toxic documents, and their G statistics."""

    def iter_distinct_doc_features(is_toxic: bool) -> Iterator[np.ndarray]:
        for batch in sample:
            labels = batch["is_toxic"].to_numpy(zero_copy_only=False)
            sentences = _Sentences(batch["text"].filter(labels == is_toxic))
            for hashes, sentence_ids in sentences.features():
                order, offsets = arrays.group_hashes(
                    hashes + sentences.rows[sentence_ids].view(np.uint64)
                )
                yield hashes[order[offsets[:-1]]]

    if not 0 < toxic_fraction < 1:
        return np.zeros(0, np.uint64), np.zeros(0)
    features, toxic_counts = np.unique(
        np.concatenate([*iter_distinct_doc_features(True)]), return_counts=True
    )
    features = features[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    index = arrays.HashIndex(features)
    clean_counts = np.zeros_like(toxic_counts)
    for hashes in iter_distinct_doc_features(False):
        clean_counts += np.bincount(
            index.find(hashes) + 1, minlength=len(features) + 1
        )[1:]

    def log_likelihood(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(n_toxic + n_clean, 1))
            for n in (n_toxic, n_clean)
        )

    total_toxic, total_clean = sum(map(len, sample)) * np.array(
        [toxic_fraction, 1 - toxic_fraction]
    )
    split_loglik = log_likelihood(toxic_counts, clean_counts) + log_likelihood(
        total_toxic - toxic_counts, total_clean - clean_counts
    )
    g_statistics = 2 * (split_loglik - log_likelihood(total_toxic, total_clean))
    is_selected = (g_statistics >= _MIN_G_STATISTIC) & (
        toxic_counts * total_clean > clean_counts * total_toxic
    )
    return features[is_selected], g_statistics[is_selected]


def _fit_weights(
    feature_ids: np.ndarray,
    sentence_ids: np.ndarray,
    doc_indices: np.ndarray,
    is_toxic: np.ndarray,
    g_statistics: np.ndarray,
) -> np.ndarray:
    """Fit the weights by maximizing the penalized noisy-OR likelihood with Adam.

    `feature_ids` and `sentence_ids` list the feature occurrences, and `doc_indices` maps each sentence to its
    document. Sentences with no features are ignored.
    """
    active_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
    doc_indices = doc_indices[active_sentences]
    penalties = _PENALTY * (_MIN_G_STATISTIC / g_statistics) ** 2
    # Initialize the weights high, because the gradient vanishes for sentences that score near 0.
    weights = np.full(len(g_statistics), -_BIAS)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        hazards = np.logaddexp(
            0, _BIAS + np.bincount(sentence_ids, weights[feature_ids], len(doc_indices))
        )
        doc_hazards = _LEAK + np.bincount(doc_indices, hazards, len(is_toxic))
        hazard_gradient = np.where(
            is_toxic, -1 / np.expm1(np.minimum(doc_hazards, 50)), 1.0
        )
        logit_gradient = hazard_gradient[doc_indices] * _hazard_to_probability(hazards)
        gradient = (
            np.bincount(feature_ids, logit_gradient[sentence_ids], len(weights))
            + penalties
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            _STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + _DAMPING)
        )
        weights = np.maximum(weights - update, 0)
    return weights


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert a hazard, -log(1 - p), to the probability p. Hazards are additive under noisy-OR."""
    return np.abs(np.expm1(-hazard))
