"""Model selection: cross-validation, sensor importance ranking and automated model search."""

import math
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count, product
from statistics import fmean

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from fleetspark.models.evaluation import evaluate
from fleetspark.models.registry import ModelRegistry
from fleetspark.models.training import Candidate, TrainedModel, TrainingSet
from fleetspark.schemas import FEATURES
from fleetspark.session import run_concurrently
from fleetspark.sources.store import Store

# Hyperparameters to search, cheapest family first. Each family's first entry is its baseline.
SEARCH_SPACE = {
    "decision_tree": (
        {"maxDepth": 7, "minInstancesPerNode": 20},
        {"maxDepth": 5, "minInstancesPerNode": 20},
        {"maxDepth": 10, "minInstancesPerNode": 50},
    ),
    "logistic_regression": (
        {"maxIter": 30, "regParam": 0.001},
        {"maxIter": 30, "regParam": 0.1},
        {"maxIter": 30, "regParam": 0.01, "elasticNetParam": 1.0},
    ),
    "random_forest": (
        {"numTrees": 20, "maxDepth": 6},
        {"numTrees": 50, "maxDepth": 8},
        {"numTrees": 30, "maxDepth": 10, "minInstancesPerNode": 10},
    ),
    "boosted_trees": (
        {"maxIter": 8, "maxDepth": 4, "stepSize": 0.3},
        {"maxIter": 15, "maxDepth": 3, "stepSize": 0.3},
        {"maxIter": 10, "maxDepth": 5, "stepSize": 0.2},
    ),
}
SUBSET_SIZES = (4, 6, 8)


def assign_fold(folds: int, seed: int = 0) -> Column:
    """Assign each case to a fold by machine, to prevent leakage between train and test sets."""
    return pmod(xxhash64("id_machine", lit(seed)), folds)


@dataclass(frozen=True)
class Trial:
    """A candidate, its fitted model and its ROC AUC on held-out cases.

    ``model`` and ``auc`` are set only for a ``finished`` trial. If the time budget runs out, the
    status is ``cancelled`` or ``not_started``.
    """

    candidate: Candidate
    model: TrainedModel | None = None
    auc: float | None = None
    status: str = "finished"


@dataclass(frozen=True)
class TrainTestSplit:
    """A training set and a test set with no machines in common."""

    training: TrainingSet
    test: DataFrame

    def attempt(self, candidate: Candidate) -> Trial:
        """Fit a candidate and evaluate it on the test set."""
        model = self.training.fit(candidate)
        return Trial(candidate, model, model.area_under_roc(self.test))


def split_by_machine(
    cases: DataFrame, folds: int, wanted: int | None = None
) -> list[TrainTestSplit]:
    """Build k-fold splits grouped by machine, optionally only the first ``wanted`` splits.

    If a fold is empty, machines are reassigned with a new seed. Raises ``ValueError`` if there
    are fewer machines than folds.
    """
    if cases.select("id_machine").distinct().limit(folds).count() < folds:
        raise ValueError(f"the cases come from too few machines for {folds} folds")
    fold_exprs = (assign_fold(folds, seed) for seed in count())
    fold = next(
        expr for expr in fold_exprs if cases.select(expr).distinct().count() == folds
    )

    def build_split(index: int) -> TrainTestSplit:
        return TrainTestSplit(
            TrainingSet(cases.where(fold != index)), cases.where(fold == index)
        )

    return run_concurrently(cases.sparkSession, build_split, range(wanted or folds))


def _group_depth_variants(
    candidates: Sequence[Candidate],
) -> list[dict[int, Candidate]]:
    """Group candidates, keyed by index. Only random forests differing just in depth share a group."""
    groups = defaultdict(dict)
    for index, candidate in enumerate(candidates):
        can_share_fit = (
            candidate.family == "random_forest" and "maxDepth" in candidate.settings
        )
        group_key = repr(
            replace(candidate, settings={**candidate.settings, "maxDepth": None})
        )
        groups[group_key if can_share_fit else index][index] = candidate
    return list(groups.values())


def _evaluate_candidate_group(
    split: TrainTestSplit, group: Mapping[int, Candidate]
) -> dict[int, float]:
    """Return the ROC AUC of each candidate in a group.

    MLlib grows a forest level by level, so for a fixed seed a shallow forest is a truncation of a
    deeper one. Only the deepest is trained, and all depths are evaluated in a single pass.
    """
    if len(group) == 1:
        return {
            index: split.attempt(candidate).auc for index, candidate in group.items()
        }
    depths = {
        index: candidate.settings["maxDepth"] for index, candidate in group.items()
    }
    store = Store(split.test.sparkSession)
    split.training.fit(group[max(depths, key=depths.get)]).save(store, "deepest")
    deepest_forest = ModelRegistry(store, lambda: None).load("deepest")
    forests = [deepest_forest.cut(str(index), depth) for index, depth in depths.items()]
    # As in MLlib, a single-class test set has an AUC of 1 if all cases failed and 0 otherwise.
    has_positives = col("true_positives") + col("false_negatives") > 0
    auc = coalesce("auc", has_positives.cast("double"))
    metrics_df = evaluate(split.test, forests)
    return dict(metrics_df.select(col("model_name").cast("int"), auc).collect())


def cross_validate(
    cases: DataFrame, candidates: Sequence[Candidate], folds: int
) -> list[float]:
    """Return each candidate's mean ROC AUC over the same folds.

    Each fit holds its own copy of the cases, so concurrency is capped at what keeps the cores busy.
    """
    spark = cases.sparkSession
    splits = split_by_machine(cases, folds)
    max_workers = math.ceil(
        2 * spark.sparkContext.defaultParallelism / cases.rdd.getNumPartitions()
    )
    tasks = product(splits, _group_depth_variants(candidates))
    results = run_concurrently(
        spark, lambda task: _evaluate_candidate_group(*task), tasks, max_workers
    )
    indices = range(len(candidates))
    return [
        fmean(aucs[index] for aucs in results if index in aucs) for index in indices
    ]


def rank_sensors_by_importance(model: TrainedModel) -> dict[str, float]:
    """Return the feature importances of a tree model trained on all sensors, highest first.

    Importances sum to 1 and are uniform if the model has no splits.
    """
    weights = model.importances()
    total = sum(weights)
    normalized = [weight / total if total else 1 / len(weights) for weight in weights]
    return dict(
        sorted(
            zip(FEATURES, normalized, strict=True), key=lambda item: (-item[1], item[0])
        )
    )


def select_best_trial(trials: Iterable[Trial]) -> Trial:
    """Return the finished trial with the highest AUC; break ties by fewest sensors, then order."""
    finished = (trial for trial in trials if trial.model)
    return max(finished, key=lambda trial: (trial.auc, -len(trial.candidate.features)))


class Budget:
    """A time budget for Spark jobs. Jobs run under it are cancelled once the deadline passes."""

    def __init__(self, spark: SparkSession, seconds: float):
        self._context = spark.sparkContext
        self._tag = f"budget-{uuid.uuid4().hex}"
        self._deadline = time.monotonic() + seconds
        self._closed = threading.Event()

    def __enter__(self) -> "Budget":
        threading.Thread(target=self._watch, daemon=True).start()
        return self

    def __exit__(self, *_: object) -> None:
        self._closed.set()

    def is_spent(self) -> bool:
        """Return whether the deadline has passed."""
        return time.monotonic() >= self._deadline

    def _watch(self) -> None:
        # Keep cancelling: a fit runs several jobs, and one cancellation could fall between them.
        while not self._closed.wait(0.1):
            if self.is_spent():
                self._context.cancelJobsWithTag(self._tag)

    def run[Result](self, func: Callable[[], Result]) -> Result | None:
        """Return the result of ``func``, or ``None`` if the budget runs out first."""
        if self.is_spent():
            return None
        self._context.addJobTag(self._tag)
        try:
            return func()
        except (Py4JJavaError, PySparkException):
            if not self.is_spent():
                raise
            return None
        finally:
            self._context.removeJobTag(self._tag)


def search(cases: DataFrame, budget: Budget) -> dict[str, list[Trial]]:
    """Run a greedy model search in three stages: ``family``, ``sensors``, then ``settings``.

    Each stage varies the best candidate so far, and all trials hold out the same quarter of the
    machines. Trials run sequentially, cheapest first, so a short budget completes some of them
    rather than cancelling them all. Only the first, a single decision tree, may exceed the budget,
    which guarantees a result. Returns every planned trial by stage, finished or not.
    """
    (split,) = split_by_machine(cases, folds=4, wanted=1)
    first, *others = (
        Candidate(family, settings[0]) for family, settings in SEARCH_SPACE.items()
    )

    def run_trial(candidate: Candidate) -> Trial:
        if budget.is_spent():
            return Trial(candidate, status="not_started")
        return budget.run(lambda: split.attempt(candidate)) or Trial(
            candidate, status="cancelled"
        )

    def run_stage(candidates: Iterable[Candidate]) -> list[Trial]:
        return list(map(run_trial, candidates))

    family_trials = [split.attempt(first), *run_stage(others)]
    best = select_best_trial(family_trials).candidate
    ranking = tuple(rank_sensors_by_importance(family_trials[0].model))
    sensor_trials = run_stage(
        replace(best, features=ranking[:size]) for size in SUBSET_SIZES
    )
    best = select_best_trial(family_trials + sensor_trials).candidate
    settings_trials = run_stage(
        replace(best, settings=params) for params in SEARCH_SPACE[best.family][1:]
    )
    return {
        "family": family_trials,
        "sensors": sensor_trials,
        "settings": settings_trials,
    }
