"""Unsupervised record linkage: estimate per-field match weights without labels.

Fits a Fellegi-Sunter model by expectation maximization (EM), with Winkler's third class. A two-class model
would misclassify relatives, who share a surname and address, as the same person.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rosterforge.functions.expressions import nested_literal
from rosterforge.models.pair_evidence import AGREEMENT_LEVELS, with_match_prediction
from rosterforge.scale.checkpoints import materialize
from rosterforge.sinks.formats import save_table

PAIR_CLASSES = ("same_person", "relatives", "strangers")

# Initial EM estimates: the probability that each field agrees, per pair class.
_INITIAL_AGREEMENT = {
    "first_name": (0.8, 0.02, 0.02),
    "last_name": (0.8, 0.7, 0.02),
    "dob": (0.8, 0.05, 0.3),
    "address": (0.6, 0.6, 0.02),
    "relationship": (0.9, 0.3, 0.4),
    "identifier": (0.8, 0.02, 0.02),
}
# Pseudocount for the initial estimates, so that a small review queue cannot distort the classes.
_PRIOR_PAIRS = 5.0
_ALL_PAIRS = "all_pairs"


def link_probabilistically(pairs: DataFrame, folder: str) -> DataFrame:
    """Estimate match weights, write them to `folder/weights` and score all `pairs` (from `compare_pairs`)."""
    pairs = materialize(pairs.select("review_id", *AGREEMENT_LEVELS))
    weights = save_table(estimate_weights(pairs), f"{folder}/weights", "json")
    return score_with_weights(pairs, weights).select(
        "review_id", "match_probability", "is_match"
    )


def estimate_weights(pairs: DataFrame, iterations: int = 200) -> DataFrame:
    """Return one row per `field` and `level`, with its probability under each of `PAIR_CLASSES` and its `weight`.

    The weight is the log2 likelihood ratio in favor of a match. The `all_pairs` row holds the class priors.
    The fit needs only the count of each agreement pattern, which Spark computes. The levels allow at most
    4,500 patterns, regardless of the number of pairs.
    """
    patterns = sorted(pairs.groupBy(*AGREEMENT_LEVELS).count().collect(), key=str)
    priors, level_probs = _fit_em(patterns, iterations)
    rows = [_weight_row(_ALL_PAIRS, None, priors, otherwise=priors[1:].sum())]
    for field, levels in AGREEMENT_LEVELS.items():
        for level, probs_by_class in zip(levels, level_probs[field], strict=True):
            rows.append(
                _weight_row(
                    field,
                    level,
                    probs_by_class,
                    otherwise=probs_by_class[1:] @ _normalize(priors[1:]),
                )
            )
    return pairs.sparkSession.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def score_with_weights(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `match_probability` and `is_match` using the output of `estimate_weights`. Null fields are ignored."""
    model = {(row.field, row.level): row for row in weights.collect()}
    likelihoods = []
    for pair_class in PAIR_CLASSES:
        likelihood = F.lit(model[_ALL_PAIRS, None][pair_class])
        for field, levels in AGREEMENT_LEVELS.items():
            probs = nested_literal(
                {level: model[field, level][pair_class] for level in levels},
                "map<string,double>",
            )
            likelihood *= F.coalesce(probs[F.col(field)], F.lit(1.0))
        likelihoods.append(likelihood)
    return with_match_prediction(pairs, likelihoods[0] / sum(likelihoods))


def _fit_em(
    patterns: list[Row], iterations: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Run EM and return the class priors and a (levels, classes) probability matrix for each field."""
    counts = np.array([pattern["count"] for pattern in patterns], float).reshape(-1, 1)
    one_hot = {field: _one_hot_levels(patterns, field) for field in AGREEMENT_LEVELS}
    initial_probs = {field: _initial_probabilities(field) for field in AGREEMENT_LEVELS}
    priors = _normalize(np.ones(len(PAIR_CLASSES)))
    level_probs = dict(initial_probs)
    for _ in range(iterations):
        likelihood = priors * np.exp(
            sum(one_hot[field] @ np.log(level_probs[field]) for field in level_probs)
        )
        expected_counts = counts * _normalize(likelihood, axis=1)
        priors = _normalize(expected_counts.sum(axis=0) + _PRIOR_PAIRS)
        for field in level_probs:
            level_probs[field] = _normalize(
                one_hot[field].T @ expected_counts + _PRIOR_PAIRS * initial_probs[field]
            )
    return priors, level_probs


def _one_hot_levels(patterns: list[Row], field: str) -> np.ndarray:
    """One-hot encode each pattern's agreement level for `field` as a (patterns, levels) matrix."""
    levels = AGREEMENT_LEVELS[field]
    one_hot = [[pattern[field] == level for level in levels] for pattern in patterns]
    return np.array(one_hot, float).reshape(-1, len(levels))


def _initial_probabilities(field: str) -> np.ndarray:
    """Return the initial (levels, classes) probability matrix for `field`.

    The probability mass outside `same` is spread uniformly for matches and goes mostly to full disagreement
    for the other classes.
    """
    same = np.array(_INITIAL_AGREEMENT[field])
    similar = [[1.0, 0.1, 0.1]] * (len(AGREEMENT_LEVELS[field]) - 2)
    different = [1.0, 1.0, 1.0]
    return np.vstack([same, (1 - same) * _normalize(np.array([*similar, different]))])


def _normalize(values: np.ndarray, axis: int = 0) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def _weight_row(
    field: str, level: str | None, probs_by_class: np.ndarray, otherwise: float
) -> dict:
    probs = dict(zip(PAIR_CLASSES, probs_by_class.tolist(), strict=True))
    return {
        "field": field,
        "level": level,
        **probs,
        "weight": float(np.log2(probs_by_class[0] / otherwise)),
    }
