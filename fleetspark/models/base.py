"""Common interface for failure models, whether loaded from a node table or trained here."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit

from fleetspark.functions.basics import evaluate_once, named_struct


class Model(ABC):
    """Predicts a failure probability for each row. The ``features`` are bound by column name."""

    def __init__(self, name: str):
        self.name = name
        self.features = sorted(self.splits())

    @abstractmethod
    def splits(self) -> Counter[str]:
        """Count how many times the model uses each feature."""

    @abstractmethod
    def explain(self, df: DataFrame) -> DataFrame:
        """Explode each row into ``feature``, ``feature_value`` and ``contribution`` rows."""

    @abstractmethod
    def _function(self) -> Callable[..., pa.Array]:
        """Return a function from features to probabilities that references only arrays.

        Executors therefore do not need this package to run it.
        """

    def _inputs(self) -> list[Column | str]:
        # A leaf-only forest uses no features, but the UDF needs an input to get the row count.
        return self.features or [lit(0.0)]

    @cached_property
    def _probability(self) -> Column:
        return arrow_udf(self._function(), "double")(*self._inputs())

    def probability(self) -> Column:
        """Return the failure probability as a column expression."""
        return self._probability

    def score(
        self, df: DataFrame, output_col: str = "failure_probability"
    ) -> DataFrame:
        """Add the failure probability as ``output_col``."""
        return df.select("*", evaluate_once(self.probability()).alias(output_col))

    def register(self, spark: SparkSession) -> None:
        """Register a failure probability SQL UDF under the model's name: ``name(struct(*))``."""
        predict_fn = self._function()
        features = self.features

        def predict_from_struct(rows: pa.Array) -> pa.Array:
            inputs = [rows.field(name) for name in features] or [pa.nulls(len(rows))]
            return predict_fn(*(column.cast(pa.float64()) for column in inputs))

        spark.udf.register(self.name, arrow_udf(predict_from_struct, "double"))


class LinearModel(Model):
    """Logistic regression: the log odds of failure are a weighted sum of the imputed features."""

    def __init__(
        self,
        name: str,
        intercept: float,
        weights: Mapping[str, float],
        fills: Mapping[str, float],
    ):
        self._intercept = intercept
        self._weights = weights
        self._fills = fills
        super().__init__(name)

    def splits(self) -> Counter[str]:
        """Return a count of one for each feature."""
        return Counter(self._weights.keys())

    def _function(self) -> Callable[..., pa.Array]:
        intercept = self._intercept
        terms = [(self._weights[name], self._fills[name]) for name in self.features]

        def probability(*inputs: pa.Array) -> pa.Array:
            log_odds = intercept + sum(
                weight * column.fill_null(fill).to_numpy()
                for column, (weight, fill) in zip(inputs, terms, strict=True)
            )
            return pa.array((1 + np.tanh(log_odds / 2)) / 2)

        return probability

    def explain(self, df: DataFrame) -> DataFrame:
        """Return each feature's contribution to the log odds, relative to its fill value."""

        def build_contribution(name: str) -> Column:
            delta = coalesce(col(name) - self._fills[name], lit(0.0))
            return named_struct(
                feature=lit(name),
                feature_value=name,
                contribution=delta * self._weights[name],
            )

        return df.select("*", inline(array(*map(build_contribution, self.features))))
