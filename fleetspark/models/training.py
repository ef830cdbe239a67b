"""Train failure models with MLlib and save them by name."""

import json
import math
import statistics
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, spark_partition_id

from fleetspark.functions.clock import as_of_timestamp
from fleetspark.models.registry import DESCRIPTION_FILE
from fleetspark.schemas import FEATURES
from fleetspark.session import cached
from fleetspark.sources import files
from fleetspark.sources.store import Store

SEED = 7
MODEL_FAMILIES = {
    "random_forest": RandomForestClassifier,
    "boosted_trees": GBTClassifier,
    "decision_tree": DecisionTreeClassifier,
    "logistic_regression": LogisticRegression,
}
DEFAULT_FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 7,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.5",
}

# Minimum partition count and maximum cases per partition. Like the seed, these affect the model.
TRAINING_PARTITIONS = 4
CASES_PER_PARTITION = 250_000

# Declare both classes so the model outputs a failure probability even if no training case failed.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Candidate:
    """A model configuration: the model family, MLlib hyperparameters and input features."""

    family: str = "random_forest"
    settings: Mapping[str, object] = field(default_factory=DEFAULT_FOREST_PARAMS.copy)
    features: tuple[str, ...] = FEATURES


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline that imputes nulls, assembles features by name and classifies."""

    pipeline: PipelineModel
    family: str
    fills: dict[str, float]

    @classmethod
    def load(cls, store: Store, name: str) -> "TrainedModel":
        """Load the latest pipeline saved as ``name``. For scoring, use ``ModelRegistry``."""
        folder = store.latest_folder(name)
        metadata = json.loads(
            files.read_text(store.spark, f"{folder}/{DESCRIPTION_FILE}")
        )
        return cls(PipelineModel.load(folder), metadata["family"], metadata["fills"])

    def save(self, store: Store, name: str) -> None:
        """Save the model and its fill values, superseding any earlier model with this name."""
        classifier = self.pipeline.stages[-1]
        with store.new_version(name) as folder:
            self.pipeline.save(folder)
            last_stage = files.list_names(store.spark, f"{folder}/stages")[-1]
            metadata = {
                "family": self.family,
                "fills": self.fills,
                "parameters": f"stages/{last_stage}/data",
                "tree_weights": (
                    classifier.treeWeights if self.family == "boosted_trees" else None
                ),
            }
            files.write_text(
                store.spark, f"{folder}/{DESCRIPTION_FILE}", json.dumps(metadata)
            )

    def score(
        self, df: DataFrame, output_col: str = "failure_probability"
    ) -> DataFrame:
        """Add a column with the predicted failure probability."""
        probability = vector_to_array(col("probability"))[1].alias(output_col)
        return self.pipeline.transform(df).select(*df.columns, probability)

    def area_under_roc(self, cases: DataFrame) -> float:
        """Compute the model's ROC AUC on labelled cases."""
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="failure_probability", labelCol="failure", numBins=0
        )
        return evaluator.evaluate(self.score(cases))

    def importances(self) -> list[float]:
        """Return the impurity-based feature importances. Tree models only."""
        return self.pipeline.stages[-1].featureImportances.toArray().tolist()


def split_by_date(cases: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split cases into training (before ``cutoff``) and test sets, dropping undated cases."""
    is_before_cutoff = col("observed_at") < as_of_timestamp(cutoff)
    return cases.where(is_before_cutoff), cases.where(~is_before_cutoff)


@contextmanager
def cached_for_training(
    cases: DataFrame, partitions: int = TRAINING_PARTITIONS
) -> Iterator[DataFrame]:
    """Cache the cases in a deterministic layout with at least ``partitions`` partitions.

    MLlib draws random numbers per partition and row. With this layout the same cases produce the
    same model regardless of cluster or source files, and a lost partition is recomputed identically.
    The partition count scales with the number of cases to keep task size bounded.
    """
    partitions = max(partitions, math.ceil(cases.count() / CASES_PER_PARTITION))
    with cached(
        cases.repartition(partitions, "case_id").sortWithinPartitions("case_id")
    ) as cached_df:
        if cached_df.count() == 0:
            raise ValueError("there are no labelled cases to learn from")
        yield cached_df


def _drop_summary(spark: SparkSession, model: Model) -> None:
    """Remove MLlib's training summary so that the model can be serialized to executors.

    The summary holds the session, which cannot be serialized once it has used an ``Observation``.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())


class TrainingSet:
    """Labelled cases and the fill values computed from them for null imputation.

    A feature's fill value is the median of its per-partition medians. Unlike a single merged
    estimate, this does not depend on task completion order.
    """

    def __init__(self, cases: DataFrame, features: Sequence[str] = FEATURES):
        self.cases = cases
        median_exprs = (
            percentile_approx(name, 0.5, 1000).alias(name) for name in features
        )
        rows = cases.groupBy(spark_partition_id()).agg(*median_exprs).collect()
        medians = {
            name: [row[name] for row in rows if row[name] is not None]
            for name in features
        }
        self.fills = {
            name: statistics.median(medians[name] or [0.0]) for name in features
        }

    def fit(self, candidate: Candidate) -> TrainedModel:
        """Fit a candidate on the full training set."""
        impute_exprs = {
            f"filled_{name}": f"coalesce({name}, {self.fills[name]!r}D)"
            for name in candidate.features
        }
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in impute_exprs.items()
        )
        classifier = MODEL_FAMILIES[candidate.family](
            labelCol="failure", **candidate.settings
        )
        if classifier.hasParam("seed"):
            classifier.setSeed(SEED)
        stages = [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(impute_exprs), outputCol="features"),
            classifier,
        ]
        pipeline = Pipeline(stages=stages).fit(
            self.cases.withMetadata("failure", _BINARY_LABEL_METADATA)
        )
        _drop_summary(self.cases.sparkSession, pipeline.stages[-1])
        fill_values = {name: self.fills[name] for name in candidate.features}
        return TrainedModel(pipeline, candidate.family, fill_values)


def fit(
    cases: DataFrame,
    candidate: Candidate = Candidate(),
    partitions: int = TRAINING_PARTITIONS,
) -> TrainedModel:
    """Fit one candidate, by default a random forest, on labelled cases."""
    with cached_for_training(cases, partitions) as training_df:
        return TrainingSet(training_df, candidate.features).fit(candidate)
