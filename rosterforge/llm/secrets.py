"""Find and redact credentials using native Spark expressions.

Regex patterns detect secrets with a known format. For the rest, two first-order character Markov models are
trained on labelled samples, one on random strings and one on ordinary identifiers, and every long token is
classified by their log-likelihood ratio.
"""

import string
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.expressions import nested_literal, evaluate_once
from rosterforge.llm.batches import text_or_empty
from rosterforge.llm.spans import replace_spans, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. Capture `group` is the secret; it must end the match and meet `min_length`."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# Candidate tokens for the Markov models to score, and their character classes.
RANDOM_STRING_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_=-]{20,}")
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_=-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)

SAMPLE_DOCUMENTS = 2_000
# Interpolation weight of the character-class prior in each transition probability, to cover unseen bigrams.
_CLASS_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]
    threshold: float

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the mean log ratio per transition. The token must use only `RANDOM_STRING_PATTERN` characters."""

        def mean_log_ratio(table: Column, codes: Column) -> Column:
            next_codes = F.slice(codes, 2, F.size(codes))
            scores = F.transform(
                next_codes, lambda code, i: table[codes[i] * len(_ALPHABET) + code]
            )
            return F.try_divide(
                F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x),
                F.size(codes) - 1,
            )

        codes = F.transform(
            F.split(token, ""), lambda char: F.instr(F.lit(_ALPHABET), char) - 1
        )
        log_ratios = nested_literal(self.log_ratios, "array<double>")
        return evaluate_once(
            log_ratios,
            lambda table: evaluate_once(codes, partial(mean_log_ratio, table)),
        )

    def is_random(self, token: Column) -> Column:
        """Check whether a token scores above the threshold. Tokens without letters, such as numbers, never qualify."""
        return token.rlike("[A-Za-z]") & (
            self.log_likelihood_ratio(token) > self.threshold
        )


def train_model(samples: DataFrame, threshold: float = 0.5) -> RandomnessModel:
    """Train the model on character bigram counts of `value`, grouped by the `is_random` label.

    Rows with a null in either column are ignored, and duplicate rows count each time. With no samples, no
    token is classified as random. Only the counts are collected to the driver, at most two per bigram.
    `threshold` is in nats per transition.
    """
    bigram = F.explode(
        F.regexp_extract_all("value", F.lit(f"(?=([{_ALPHABET}]{{2}}))"), 1)
    ).alias("pair")
    bigrams = samples.filter(F.isnotnull("is_random")).select("is_random", bigram)
    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_random, (first, second), count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), _ALPHABET.index(first), _ALPHABET.index(second)] = count
    log_ratios = np.log(
        _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
    )
    return RandomnessModel(tuple(log_ratios.round(3).ravel().tolist()), threshold)


def generate_training_samples(
    documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic samples for `train_model` from about `sample_documents` distinct texts.

    Use this when no labelled data is available. Ordinary identifiers are words from the texts, joined in
    common naming styles. Random strings are digests of those words in common key encodings.
    """
    stride = max(1, documents.count() // sample_documents)
    texts = (
        documents.select("text")
        .filter(F.pmod(F.xxhash64("text"), F.lit(stride)) == 0)
        .distinct()
    )
    word_regex = r"\b(?:[A-Za-z][a-z]*+|[0-9]++)\b"
    phrase = F.explode(
        F.regexp_extract_all(
            text_or_empty(), F.lit(f"{word_regex}(?: {word_regex}){{0,3}}"), 0
        )
    )
    words = F.lower("phrase")
    styles = [
        F.replace(words, F.lit(" "), F.lit(separator))
        for separator in ("_", "-", "/", "")
    ]
    styles += [F.replace(F.initcap(words), F.lit(" ")), F.upper(styles[0])]
    digest = F.sha2("phrase", 256)
    base64 = F.base64(F.unhex(digest))
    alnum = F.translate(base64, "+/=", "")
    encodings = [
        digest,
        base64,
        F.translate(base64, "+/=", "-_"),
        alnum,
        F.upper(alnum),
        F.lower(alnum),
    ]

    def build_sample(variants: list[Column], is_random: bool) -> Column:
        variant = F.elt(F.pmod(F.hash("phrase"), F.lit(len(variants))) + 1, *variants)
        return F.struct(variant.alias("value"), F.lit(is_random).alias("is_random"))

    phrases = texts.select(phrase.alias("phrase")).distinct()
    return phrases.select(
        F.inline(F.array(build_sample(styles, False), build_sample(encodings, True)))
    )


def find_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add or replace `secrets`, an array of spans with `kind`, `start` and exclusive `end` in code points of `text`.

    Each span covers the full regex match, so an assignment's span starts at its keyword.

    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. Spans are sorted by
    start, then in `SECRET_PATTERNS` order with `random` tokens last. A `random` span is dropped if the
    preceding span covers it. Each row is scanned independently and in full; null or empty text yields an
    empty array.
    """
    return documents.withColumn(
        "secrets", _detect_secret_spans(text_or_empty(), model, whole_matches=True)
    )


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each range of `text` covered by secrets with `mask`, preserving all rows, nulls and other columns.

    For assignments, only the value is masked.
    """
    spans = _detect_secret_spans(text_or_empty(), model, whole_matches=False)
    return documents.withColumn("text", replace_spans(F.col("text"), spans, mask))


def _detect_secret_spans(
    text: Column, model: RandomnessModel, whole_matches: bool
) -> Column:
    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["kind"] != RANDOM_STRING_PATTERN.name)
                | (i == 0)
                | (F.get(spans, i - 1)["end"] < span["end"])
            )

        def drop_rank(span: Column) -> Column:
            return F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            )

        return F.transform(F.filter(spans, should_keep), drop_rank)

    pattern_spans = [
        _match_spans(text, kind, rank, whole_matches)
        for rank, kind in enumerate(SECRET_PATTERNS)
    ]
    random_spans = _match_spans(
        text, RANDOM_STRING_PATTERN, len(pattern_spans), whole_matches, model
    )
    return evaluate_once(
        F.sort_array(F.concat(*pattern_spans, random_spans)), deduplicate_spans
    )


def _match_spans(
    text: Column,
    kind: SecretPattern,
    rank: int,
    whole_matches: bool,
    model: RandomnessModel | None = None,
) -> Column:
    """Return one pattern's spans. Spark gives no match offsets, so use a running sum of match and gap lengths."""

    def span_length(match: Column) -> Column:
        secret = (
            F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        )
        is_secret = (
            model.is_random(secret) if model else F.length(secret) >= kind.min_length
        )
        return F.when(
            is_secret, F.length(match if whole_matches else secret)
        ).otherwise(0)

    def build_span(length: Column, end: Column) -> Column:
        fields = {
            "start": end - length,
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(kind.name),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def locate_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        spans = F.filter(
            F.zip_with(lengths, ends, build_span),
            lambda span: span["end"] > span["start"],
        )
        return F.when(F.array_max(lengths) > 0, spans).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0),
        lambda matches: evaluate_once(
            F.transform(matches, span_length),
            lambda lengths: locate_spans(matches, lengths),
        ),
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return character transition probabilities, smoothed with a prior from character-class transitions."""
    membership = np.array(
        [[char in chars for char in _ALPHABET] for chars in _CHARACTER_CLASSES], float
    )
    class_transitions = membership @ counts @ membership.T + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    prior = membership.T @ (class_transitions / membership.sum(axis=1)) @ membership
    smoothed = counts + len(_ALPHABET) * prior
    return (1 - _CLASS_WEIGHT) * smoothed / smoothed.sum(
        axis=1, keepdims=True
    ) + _CLASS_WEIGHT * prior
