"""Brute-force reference implementations of the corpus operators. Documents are `(doc_id, text)` tuples."""

import base64
import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import tiktoken
from tokenizers import Tokenizer

from rosterforge.llm.bpe import SPLIT_PATTERN
from rosterforge.llm.queries import BYTE_BPE_FILE, END_ID, WORD_BPE_FILE, tokenizer_file

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, size: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def doc_sort_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def benchmark_overlap(documents, items, size: int = 10) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    items_by_window = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for window in windows(words, min(size, len(words))):
                items_by_window[window].add(item_id)
    rows, sizes = [], set(map(len, items_by_window))
    for doc_id, text in documents:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for length in sizes:
            for start, window in enumerate(windows(words, length)):
                if window in items_by_window:
                    hits.update(range(start, start + length))
                    item_ids.update(map(str, items_by_window[window] - {None}))
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                len(item_ids),
                sha256(",".join(sorted(item_ids))),
                bool(hits),
            )
        )
    return rows


def byte_bpe(ranks: dict[bytes, int] | None = None) -> tiktoken.Encoding:
    if ranks is None:
        lines = map(
            bytes.split, tokenizer_file(BYTE_BPE_FILE).read_bytes().splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def bpe_round_trip(documents) -> list[tuple]:
    encoding = byte_bpe()
    encoded = [
        (doc_id, text or "", encoding.encode_ordinary(text or ""))
        for doc_id, text in documents
    ]
    return [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]


def near_duplicate_groups(
    documents, similarity: str = "0.85", size: int = 5
) -> list[tuple]:
    tokenized = [split_words(lower(text)) for _, text in documents]
    shingle_sets = [
        set(windows(words, min(size, len(words)))) if words else set()
        for words in tokenized
    ]
    component = {doc_id: doc_id for doc_id, _ in documents}
    candidates = [
        (key, shingles)
        for (key, _), shingles in zip(documents, shingle_sets, strict=True)
        if shingles and key is not None
    ]
    numerator, denominator = Fraction(similarity).as_integer_ratio()
    for (a, left), (b, right) in combinations(candidates, 2):
        if denominator * min(len(left), len(right)) < numerator * max(
            len(left), len(right)
        ):
            continue
        overlap = len(left & right)
        if component[a] != component[b] and denominator * overlap >= numerator * (
            len(left) + len(right) - overlap
        ):
            new_root, old_root = sorted((component[a], component[b]))
            component = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(documents, shingle_sets, strict=True)
    ]


def token_ids(documents, tokenizer_name: str = WORD_BPE_FILE) -> list[tuple]:
    """Return each document's id, start offset and token ids, ordered by document id."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    rows, offset = [], 0
    for doc_id, text in sorted(
        documents, key=lambda document: doc_sort_key(document[0])
    ):
        rows.append(
            (
                doc_id,
                offset,
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID],
            )
        )
        offset += len(rows[-1][2])
    return rows


def token_file_round_trip(documents) -> list[tuple]:
    return [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, offset, ids in token_ids(documents)
    ]


def backoff_scores(
    documents, corpus=None, order: int = 3, backoff: float = 0.4
) -> list[tuple]:
    """Return each document's id, word count, backoff count, unseen word count and log score."""

    def count_ngrams(text) -> Counter:
        words = split_words(lower(text))
        ngram_counts = Counter(
            ngram for size in range(1, order + 1) for ngram in windows(words, size)
        )
        return ngram_counts + Counter({(): len(words)})

    counts = Counter()
    for _, text in documents if corpus is None else corpus:
        counts.update(count_ngrams(text))
    rows = []
    for doc_id, text in documents:
        words, doc_counts = split_words(lower(text)), (
            count_ngrams(text) if corpus is None else Counter()
        )
        backoffs, unseen, log_score = 0, 0, 0.0
        for end in range(1, len(words) + 1):
            ngram, factor = tuple(words[max(end - order, 0) : end]), 1.0
            while len(ngram) > 1 and counts[ngram] == doc_counts[ngram]:
                ngram, factor, backoffs = ngram[1:], factor * backoff, backoffs + 1
            unseen += counts[ngram] == doc_counts[ngram]
            context_count = max(counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            log_score += math.log10(
                factor * (counts[ngram] - doc_counts[ngram] or backoff) / context_count
            )
        rows.append((doc_id, len(words), backoffs, unseen, log_score))
    return rows


def quality_measures(documents) -> list[tuple]:
    rows = []
    for doc_id, text in documents:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        counts = Counter(windows(words, 3))
        starts = [
            start
            for start, window in enumerate(windows(words, 3))
            if counts[window] > 1
        ]
        repeated = len({start + offset for start in starts for offset in range(3)})
        symbols = sum(char in "#*$%&|<>" for char in text or "")
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        metrics = (
            len(words),
            len("".join(words)),
            symbols,
            len(lines) - len(set(lines)),
            repeated,
        )
        rows.append((doc_id, *metrics, failed))
    return rows


def remove_repeated_bytes(documents, size: int = 50) -> list[tuple]:
    """Return each document's id, byte count, removed byte count, removed spans and retained bytes."""
    first_seen = {}
    for doc_id, text in sorted(
        documents, key=lambda document: -doc_sort_key(document[0])
    ):
        first_seen.update(
            dict.fromkeys(windows((text or "").encode(), size), doc_sort_key(doc_id))
        )
    rows = []
    for doc_id, text in documents:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start, window in enumerate(windows(data, size)):
            if first_seen[window] < doc_sort_key(doc_id):
                mask[start : start + size] = b"x" * size
        retained = bytes(
            byte for byte, masked in zip(data, mask, strict=True) if not masked
        )
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        rows.append((doc_id, len(data), len(data) - len(retained), spans, retained))
    return rows


def repeated_byte_stats(documents) -> list[tuple]:
    return [
        (*row, len(spans), sha256(retained))
        for *row, spans, retained in remove_repeated_bytes(documents)
    ]


def remove_repeated_phrases(documents, size: int = 20) -> list[tuple]:
    """Return each document's id, word count, removed word count and retained words."""
    first_seen = {}
    for doc_id, text in documents:
        for start, window in enumerate(windows(split_words(text), size)):
            first_seen[window] = min(
                first_seen.get(window, (math.inf, math.inf)),
                (doc_sort_key(doc_id), start),
            )
    rows = []
    for doc_id, text in documents:
        words, removed = split_words(text), set()
        for start, window in enumerate(windows(words, size)):
            if first_seen[window] < (doc_sort_key(doc_id), start):
                removed.update(range(start, start + size))
        retained = [word for i, word in enumerate(words) if i not in removed]
        rows.append((doc_id, len(words), len(removed), retained))
    return rows


def repeated_phrase_stats(documents) -> list[tuple]:
    return [
        (*row, sha256(" ".join(retained)))
        for *row, retained in remove_repeated_phrases(documents)
    ]


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in ASSIGNMENT.finditer(text or "")
        if len(m[2]) >= 8
    ]
    for rank, kind, pattern, min_length in (
        (1, "access", "AKIA[A-Z0-9]+", 16),
        (2, "hex", "[0-9a-f]+", 32),
    ):
        matches = re.finditer(pattern, text or "")
        spans += [
            (m.start(), rank, kind, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def secret_counts(documents) -> list[tuple]:
    rows = []
    for doc_id, text in documents:
        spans = find_secrets_by_pattern(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        rows.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    return rows
