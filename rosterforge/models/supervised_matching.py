"""Supervised record matching: train a pair classifier on data stewards' review labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.models.classifier import Classifier, recall_by_class
from rosterforge.models.pair_evidence import AGREEMENT_LEVELS, with_match_prediction
from rosterforge.scale.checkpoints import materialize
from rosterforge.sinks.formats import save_table

MATCH_CLASSIFIER = Classifier(AGREEMENT_LEVELS, classes=(False, True))


def learn_match_model(pairs: DataFrame, folder: str) -> DataFrame:
    """Train on 80% of the labeled pairs and score all `pairs` (from `compare_pairs`) with the saved model.

    Writes the model to `folder/model` and its recall on the test set to `folder/quality`.
    """
    is_held_out = F.col("review_id") % 5 == 0
    split = (
        F.when(F.isnull("same_person"), "pending")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    pairs = materialize(pairs.withColumn("split", split))
    MATCH_CLASSIFIER.train(
        pairs.filter(F.col("split") == "train"), "same_person", f"{folder}/model"
    )
    scored = score_with_model(pairs, f"{folder}/model")
    test_set = scored.filter(F.col("split") == "test")
    save_table(
        recall_by_class(test_set, "same_person", "is_match"),
        f"{folder}/quality",
        "json",
    )
    return scored.select("review_id", "split", "match_probability", "is_match")


def score_with_model(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add `match_probability` and `is_match` using a saved model."""
    predictions = MATCH_CLASSIFIER.predict(pairs, model_path)
    return with_match_prediction(predictions, F.col("probabilities")[1]).drop(
        "probabilities"
    )
