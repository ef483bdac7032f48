"""Logistic regression over low-cardinality categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.scale.joins import union_by_name


@dataclass(frozen=True)
class Classifier:
    """Predicts one of `classes` from categorical columns that hold one of their `levels`, or null if missing."""

    levels: Mapping[str, Sequence[str]]
    classes: Sequence[object]

    def train(self, df: DataFrame, label_col: str, path: str) -> None:
        """Fit the model on `df` and save it to `path`, which must not exist yet.

        Identical rows are aggregated into one weighted row. This gives the same fit with a single pass over the
        data, after which the solver iterates over a table bounded by the number of level combinations.
        """
        weighted = df.groupBy(*self.levels, label_col).agg(F.count("*").alias("weight"))
        # One example per class with all-null features keeps the model defined if a class is missing from the data.
        priors = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.classes))).alias(label_col),
            F.lit(1).alias("weight"),
        )
        # Sort the few weighted rows in one partition so the model does not depend on input partitioning.
        examples = (
            union_by_name([weighted, priors])
            .repartition(1)
            .sortWithinPartitions(*weighted.columns)
        )
        target = (
            F.array_position(F.lit(list(self.classes)), F.col(label_col)) - 1
        ).alias("label")
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.003, maxIter=40, tol=1e-5
        )
        estimator.fit(examples.select(self._features(), target, "weight")).save(path)

    def predict(self, df: DataFrame, path: str) -> DataFrame:
        """Add `probabilities`, in the order of `classes`, using the model saved at `path`."""
        scored = LogisticRegressionModel.load(path).transform(
            df.select("*", self._features())
        )
        return scored.select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )

    def _features(self) -> Column:
        one_hot = (
            F.col(name).eqNullSafe(level)
            for name, levels in self.levels.items()
            for level in levels
        )
        return array_to_vector(F.array(*one_hot).cast("array<double>")).alias(
            "features"
        )


def recall_by_class(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return the row count and recall for each true class."""
    recall = F.avg((F.col(label_col) == F.col(prediction_col)).cast("double"))
    return df.groupBy(label_col).agg(F.count("*").alias("rows"), recall.alias("recall"))


def first_matching_level(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, level) for level, condition in conditions.items())
    )
