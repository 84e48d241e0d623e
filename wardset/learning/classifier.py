"""Logistic regression on a study's image embedding and patient demographics."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    concat,
    lit,
    mode,
    size,
    when,
)

from wardset.functions.vectors import zero_vector
from wardset.imaging.models import EMBEDDING_DIMENSION
from wardset.operators.embeddings import EMBEDDING_COL, EMBEDDING_OK_COL
from wardset.sources.saved import VersionLog

_GENDERS = ("F", "M")


@dataclass(frozen=True)
class StudyClassifier:
    """Binary classifier for rows with an embedding, its validity flag, ``age`` and ``gender``.

    If the training data lacks either class, no regression is fit and every score is ``base_rate``.
    """

    regression: LogisticRegressionModel | None
    base_rate: float
    dimension: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        reg_param: float = 1.0,
        dimension: int | None = None,
    ) -> StudyClassifier:
        """Fit with strong L2 regularization, since a thousand correlated features overfit quickly.

        ``dimension`` is the expected embedding length and defaults to the most common length.
        """
        base_rate, mode_dimension = train_df.agg(
            avg(label_col), mode(size(EMBEDDING_COL), True)
        ).first()
        dimension = dimension or mode_dimension or EMBEDDING_DIMENSION
        if base_rate in (None, 0, 1):
            return cls(None, 0.5 if base_rate is None else base_rate, dimension)
        features_df = train_df.select(
            F.col(label_col).alias("label"),
            _assemble_features(dimension).alias("features"),
        )
        return cls(
            LogisticRegression(regParam=reg_param, tol=1e-4).fit(features_df),
            base_rate,
            dimension,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability that the label is 1."""
        if self.regression is None:
            return df.withColumn("score", lit(self.base_rate))
        scored = self.regression.transform(
            df.withColumn("features", _assemble_features(self.dimension))
        )
        return scored.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``."""
        version_log = VersionLog(spark, folder)
        version = version_log.next_name()
        if self.regression is not None:
            self.regression.save(str(version_log.folder / version))
        metadata = {"base_rate": self.base_rate, "dimension": self.dimension}
        version_log.finish(
            version, {"is_fitted": self.regression is not None, **metadata}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> StudyClassifier:
        """Load the latest model version from ``folder``."""
        version_log = VersionLog(spark, folder)
        metadata = version_log.record()
        if metadata is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        path = str(version_log.folder / metadata["version"])
        regression = (
            LogisticRegressionModel.load(path) if metadata["is_fitted"] else None
        )
        return cls(regression, metadata["base_rate"], metadata["dimension"])


def _assemble_features(dimension: int) -> Column:
    """Assemble the feature vector, treating a malformed embedding or age as missing."""
    non_finite = lit([math.nan, math.inf, -math.inf]).cast("array<float>")
    # arrays_overlap returns null if the embedding contains a null, which also fails this check.
    is_valid = (size(EMBEDDING_COL) == dimension) & ~arrays_overlap(
        EMBEDDING_COL, non_finite
    )
    embedding = when(is_valid, F.col(EMBEDDING_COL)).otherwise(zero_vector(dimension))
    # Spark orders NaN above infinity, so this comparison excludes both.
    has_age = (F.abs(F.col("age").cast("float")) < math.inf).eqNullSafe(True)
    scalar_features = [
        F.col(EMBEDDING_OK_COL),
        has_age,
        when(has_age, F.col("age")).otherwise(0),
        *(F.col("gender").eqNullSafe(gender) for gender in _GENDERS),
    ]
    return array_to_vector(
        concat(embedding, array(*(col.cast("float") for col in scalar_features)))
    )
