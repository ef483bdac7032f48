"""Score documents with a distributed stupid-backoff n-gram model (Brants et al., EMNLP 2007).

Documents are exploded into n-grams of every order. These are aggregated into hash-partitioned count tables,
the tables are joined back to the n-grams, and the words' log scores are summed per document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm import arrays
from rosterforge.llm.batches import PORTION_BYTES, Blocks, Columns
from rosterforge.llm.key_counts import resolve_counts, look_up_counts
from rosterforge.llm.words import LOWER_CASE, Words

_SCORES = "doc_id long, n_words long, n_backoffs long, n_unseen long, log_score double"


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    waves: int = 3,
    block_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Score each text using n-gram counts from `corpus`, or leave-one-out counts from `documents` if omitted.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A word's score is the count of the longest
    known n-gram ending at it, up to `order` words, divided by the count of that n-gram's context (the total
    word count for a unigram). Each backoff to a lower order multiplies the score by `backoff`, and an unseen
    word gets a pseudocount of `backoff`. N-grams are identified by 64-bit hashes.

    Returns only `doc_id`, `n_words`, `n_backoffs` (backoff steps), `n_unseen` (unseen words), `log_score`
    (the sum of log10 scores) and `perplexity`. A text that is null or has no words gets zeros and a null
    perplexity. Ids are only passed through, so they may be null, and a duplicate row counts as a separate
    document. Increasing `waves` lowers peak disk usage at the cost of one more pass over the texts per wave.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    blocks = Blocks.of_documents(documents, block_bytes)
    corpus_blocks = None if corpus is None else Blocks.of_documents(corpus, block_bytes)

    def extract_keys(block: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(_ngram_hashes(Words(block["text"], LOWER_CASE), order))

    def score_block(block: pa.RecordBatch, lookup_results: pa.RecordBatch) -> Columns:
        words = Words(block["text"], LOWER_CASE)
        ngrams = _ngram_hashes(words, order)
        doc_indices = _ngram_doc_indices(words, order) if leave_one_out else None
        counts = resolve_counts(np.concatenate(ngrams), lookup_results, doc_indices)
        counts_by_order = np.split(counts, np.cumsum([*map(len, ngrams)])[:-1])
        return {
            "doc_id": block["doc_id"],
            **_sum_scores(words, counts_by_order, backoff),
        }

    leave_one_out = corpus is None
    scores = blocks.apply_with(
        look_up_counts(blocks, extract_keys, corpus_blocks, waves), score_block, _SCORES
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log_score", "n_words"))
    )


def _ngram_hashes(words: Words, order: int) -> list[np.ndarray]:
    """Return n-gram hashes by order. The empty n-gram precedes every word, so its count is the word count."""
    hashes = [
        words.window_hashes(size)[words.window_starts(size)]
        for size in range(1, order + 1)
    ]
    return [np.zeros(len(words), np.uint64), *hashes]


def _ngram_doc_indices(words: Words, order: int) -> np.ndarray:
    """Return the document index of each n-gram from `_ngram_hashes`."""
    sizes = np.maximum(np.arange(order + 1), 1)[:, None]
    doc_indices = np.tile(np.arange(len(words.counts), dtype=np.int32), order + 1)
    return np.repeat(doc_indices, np.maximum(words.counts - sizes + 1, 0).ravel())


def _sum_scores(
    words: Words, counts: list[np.ndarray], backoff: float
) -> dict[str, np.ndarray]:
    """Sum word scores per document. `counts[n]` holds the n-gram counts, aligned with `Words.window_starts`."""
    scores = np.maximum(counts[1], backoff) / np.maximum(counts[0], 1)
    backoffs = np.zeros(len(words))
    context_counts = counts[1]
    for size, freqs in enumerate(counts[2:], 2):
        starts = words.window_starts(size)
        seen = starts[freqs > 0]
        backoffs[starts + size - 1] += 1
        backoffs[seen + size - 1] = 0
        scores[seen + size - 1] = freqs[freqs > 0] / np.maximum(
            context_counts[seen], freqs[freqs > 0]
        )
        context_counts = np.zeros(len(words), np.int64)
        context_counts[starts] = freqs
    doc_indices = arrays.lengths_to_row_indices(words.counts)
    per_word = {
        "n_backoffs": backoffs,
        "n_unseen": counts[1] == 0,
        "log_score": np.log10(scores) + backoffs * np.log10(backoff),
    }
    totals = {
        name: np.bincount(doc_indices, values, len(words.counts))
        for name, values in per_word.items()
    }
    return {"n_words": words.counts, **totals}
