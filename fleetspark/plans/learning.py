"""Training jobs for inspection data and the sensor feed. Models are saved by name in the target.

A model depends on its training data, hyperparameters and number of ``partitions``, not on the
cluster. The partition count is a minimum: large training sets use more.
"""

import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit

from fleetspark.functions.clock import TICK, as_of_timestamp
from fleetspark.functions.markers import ALERT_THRESHOLD, is_alert, predicted_class
from fleetspark.models import early_warning, evaluation, selection, unsupervised
from fleetspark.models.base import Model
from fleetspark.models.training import (
    TRAINING_PARTITIONS,
    Candidate,
    TrainingSet,
    cached_for_training,
    fit,
    split_by_date,
)
from fleetspark.operators import reliability
from fleetspark.operators.devices import add_location
from fleetspark.operators.layers import with_prediction
from fleetspark.operators.ranges import get_drifting_sensors
from fleetspark.operators.readings import flatten
from fleetspark.plans.inputs import PRODUCTION_MODEL, REPORT_TIME, Inputs
from fleetspark.schemas import FEATURES, VIEW_NAMES
from fleetspark.sources.store import Store
from fleetspark.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

# Inspections on or after this date form the holdout set.
HOLDOUT_START = datetime(2021, 8, 10, tzinfo=UTC)
TRAINED_MODEL = "failure_model"

# Hyperparameter grid of (number of trees, maximum depth), simplest first.
FOREST_GRID = tuple(product((20, 50), (4, 8)))


def _compute_auc_by_model(
    cases_df: DataFrame, *models: Model
) -> dict[str, float | None]:
    """Return each model's exact ROC AUC, which is None unless both classes are present."""
    return dict(
        evaluation.evaluate(cases_df, models).select("model_name", "auc").collect()
    )


def _report_auc(store: Store, auc_by_model: Mapping[str, float | None]) -> None:
    """Log each model's holdout ROC AUC and write it to the ``quality`` table."""
    for name, auc in auc_by_model.items():
        logger.info("%s: held-out area under the ROC curve is %s", name, auc)
    store.replace(
        "quality",
        create_literal_table(
            store.spark, auc_by_model.items(), "model string, auc double"
        ),
    )


def train_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: datetime = HOLDOUT_START,
    model_name: str = TRAINED_MODEL,
    partitions: int = TRAINING_PARTITIONS,
    target: str | None = None,
) -> DataFrame:
    """Train and save a random forest, then score the holdout set with the saved model."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    train_df, holdout_df = split_by_date(inputs.labelled_cases(), held_out_from)
    fit(train_df, partitions=partitions).save(store, model_name)
    model = inputs.models(store).load(model_name)
    _report_auc(store, _compute_auc_by_model(holdout_df, model))
    probability = col("failure_probability")
    return model.score(holdout_df).select(
        "case_id",
        "failure",
        probability,
        predicted_class(probability).alias("prediction"),
    )


def tune_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 3,
    model_name: str = TRAINED_MODEL,
    partitions: int = TRAINING_PARTITIONS,
    target: str | None = None,
) -> DataFrame:
    """Tune the tree count and depth by cross-validation, then refit and save the best model."""
    candidates = [
        Candidate(settings={"numTrees": num_trees, "maxDepth": max_depth})
        for num_trees, max_depth in FOREST_GRID
    ]
    with cached_for_training(
        Inputs(spark, data_dir).labelled_cases(), partitions
    ) as cases_df:
        case_count = cases_df.count()
        mean_aucs = selection.cross_validate(cases_df, candidates, folds)
        best_index = mean_aucs.index(max(mean_aucs))
        TrainingSet(cases_df).fit(candidates[best_index]).save(
            Store(spark, target), model_name
        )
    rows = [
        (*FOREST_GRID[i], case_count, auc, i == best_index)
        for i, auc in enumerate(mean_aucs)
    ]
    return create_literal_table(
        spark,
        rows,
        "trees int, max_depth int, cases bigint, mean_auc double, chosen boolean",
    )


def auto_select_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: timedelta = timedelta(seconds=60),
    held_out_from: datetime = HOLDOUT_START,
    model_name: str = TRAINED_MODEL,
    partitions: int = TRAINING_PARTITIONS,
    target: str | None = None,
) -> DataFrame:
    """Search model families, feature subsets and hyperparameters within a time budget.

    Returns one row per planned trial, with its ``status``. The best model is saved, after being
    ``refitted`` on the full training set if the budget allows. Only that model is evaluated on
    the holdout set, so holdout data never influences model selection.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    train_df, holdout_df = split_by_date(inputs.labelled_cases(), held_out_from)
    with (
        cached_for_training(train_df, partitions) as cases_df,
        selection.Budget(spark, budget.total_seconds()) as time_budget,
    ):
        trials_by_step = selection.search(cases_df, time_budget)
        best_trial = selection.select_best_trial(
            chain.from_iterable(trials_by_step.values())
        )
        refitted_model = time_budget.run(
            lambda: TrainingSet(cases_df).fit(best_trial.candidate)
        )
    (refitted_model or best_trial.model).save(store, model_name)
    auc_by_model = _compute_auc_by_model(
        holdout_df, inputs.models(store).load(model_name)
    )
    _report_auc(store, auc_by_model)
    trials = [
        (step, trial)
        for step, step_trials in trials_by_step.items()
        for trial in step_trials
    ]
    rows = [
        (
            trial_number,
            step,
            trial.candidate.family,
            ",".join(trial.candidate.features),
            json.dumps(trial.candidate.settings),
            trial.status,
            trial.auc,
            trial is best_trial,
            *(
                (refitted_model is not None, auc_by_model[model_name], model_name)
                if trial is best_trial
                else [None] * 3
            ),
        )
        for trial_number, (step, trial) in enumerate(trials, start=1)
    ]
    schema = (
        "trial int, step string, family string, features string, settings string, "
        "status string, validation_auc double, chosen boolean, refitted boolean, "
        "held_out_auc double, model_name string"
    )
    return create_literal_table(spark, rows, schema)


def sensor_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: datetime = HOLDOUT_START,
    best: int = 4,
    partitions: int = TRAINING_PARTITIONS,
    target: str | None = None,
) -> DataFrame:
    """Rank sensors by feature importance and evaluate a forest trained on the top ``best``."""
    train_df, holdout_df = split_by_date(
        Inputs(spark, data_dir).labelled_cases(), held_out_from
    )
    with cached_for_training(train_df, partitions) as cases_df:
        non_null_counts = cases_df.agg(
            *(count(name).alias(name) for name in FEATURES)
        ).first()
        training_set = TrainingSet(cases_df)
        full_model = training_set.fit(Candidate())
        importances = selection.rank_sensors_by_importance(full_model)
        reduced_model = training_set.fit(Candidate(features=tuple(importances)[:best]))
    models = {"all sensors": full_model, f"best {best} sensors": reduced_model}
    _report_auc(
        Store(spark, target),
        {name: model.area_under_roc(holdout_df) for name, model in models.items()},
    )
    rows = [
        (name, non_null_counts[name], importances[name], rank)
        for rank, name in enumerate(importances, 1)
    ]
    schema = (
        "feature string, training_values bigint, importance double, importance_rank int"
    )
    return create_literal_table(spark, rows, schema)


def failure_map_trained_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = REPORT_TIME,
    lookback: timedelta = TICK,
    threshold: float = ALERT_THRESHOLD,
    model_name: str = TRAINED_MODEL,
    partitions: int = TRAINING_PARTITIONS,
    target: str | None = None,
) -> DataFrame:
    """Train and save a random forest on all inspections, then score the current map markers."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    fit(inputs.labelled_cases(), partitions=partitions).save(store, model_name)
    located_df = add_location(inputs.current(as_of, lookback), inputs.valid_devices())
    scored_df = inputs.models(store).load(model_name).score(located_df)
    return with_prediction(scored_df, threshold).select(
        col("id").alias("reading_id"),
        col("id_machine").alias("id"),
        "lon",
        "lat",
        "prediction",
        "prediction_probability",
        is_alert(col("failure_probability"), threshold).alias("in_heat"),
        "style",
    )


def promote_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: datetime = HOLDOUT_START,
    candidate: str = "failure_candidate",
    served_as: str = "production",
    first_model: str = PRODUCTION_MODEL,
    partitions: int = TRAINING_PARTITIONS,
    target: str | None = None,
) -> DataFrame:
    """Train a candidate and promote it if its holdout AUC exceeds that of the served model.

    The alias ``served_as`` points to ``first_model`` until a candidate is promoted. The decision
    is appended to the ``releases`` table before a single rename updates the alias, and both models
    keep their own names. Returns each holdout case with its old, new and served failure
    probability.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    registry = inputs.models(store)
    if not registry.is_saved(served_as):
        registry.point(served_as, first_model)
    train_df, holdout_df = split_by_date(inputs.labelled_cases(), held_out_from)
    fit(train_df, partitions=partitions).save(store, candidate)

    old_model = registry.load(served_as)
    new_model = registry.load(candidate)
    auc_by_model = _compute_auc_by_model(holdout_df, old_model, new_model)
    old_auc = auc_by_model[served_as]
    new_auc = auc_by_model[candidate]
    promoted = new_auc is not None and new_auc > old_auc
    decision_df = create_literal_table(
        spark,
        [(registry.stands_for(served_as), old_auc, candidate, new_auc, promoted)],
        "old_model string, old_auc double, new_model string, new_auc double, promoted boolean",
    )
    store.append("releases", decision_df.withColumn("decided_at", current_timestamp()))
    if promoted:
        registry.point(served_as, candidate)
    return holdout_df.select(
        "case_id",
        "failure",
        old_model.probability().alias("old_probability"),
        new_model.probability().alias("new_probability"),
        lit(old_auc).cast("double").alias("old_auc"),
        lit(new_auc).cast("double").alias("new_auc"),
        lit(promoted).alias("promoted"),
        registry.load(served_as).probability().alias("served_probability"),
    )


def train_early_warning_model(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: datetime = datetime(2021, 9, 1, 0, 22, tzinfo=UTC),
    horizon: int = early_warning.HORIZON,
    threshold: float = ALERT_THRESHOLD,
    failure_model: str = PRODUCTION_MODEL,
    model_name: str = "early_warning",
    partitions: int = TRAINING_PARTITIONS,
    target: str | None = None,
) -> DataFrame:
    """Train and evaluate a model predicting which healthy machines alert within ``horizon`` ticks.

    Examples are built from the feed and written to the ``warning_examples`` table. Training data
    ends one horizon before ``held_out_from`` to keep holdout readings from leaking into the labels.
    If the training set is empty, the warning probability falls back to the failure probability.
    Returns the scored holdout examples.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, target)
    baseline_model = inputs.model(failure_model)
    registry = inputs.models(store)
    drifting_sensors = [
        VIEW_NAMES[sensor] for sensor in get_drifting_sensors(inputs.ranges())
    ]
    scored_df = baseline_model.score(
        early_warning.get_last_readings_per_tick(inputs.feed())
    )
    examples_df = early_warning.warning_examples(
        scored_df, drifting_sensors, horizon, threshold
    )
    cases_df = early_warning.as_cases(store.replace("warning_examples", examples_df))
    train_df = cases_df.where(
        col("received_at") < as_of_timestamp(held_out_from - horizon * TICK)
    )
    holdout_df = cases_df.where(col("received_at") >= as_of_timestamp(held_out_from))
    if train_df.isEmpty():
        registry.point(model_name, failure_model)
    else:
        fit(
            train_df,
            early_warning.build_warning_candidate(drifting_sensors),
            partitions,
        ).save(store, model_name)
    warning_model = registry.load(model_name)
    _report_auc(store, _compute_auc_by_model(holdout_df, warning_model, baseline_model))
    output_columns = (
        "reading_no",
        "id_machine",
        "tick_start",
        "failure_probability",
        "turns_red",
    )
    return holdout_df.select(
        *output_columns, warning_model.probability().alias("warning_probability")
    )


def time_to_failure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve in days, treating machines that have not failed as censored."""
    intervals_df = reliability.find_survival_intervals(
        Inputs(spark, data_dir).labelled_cases()
    )
    return reliability.estimate_survival_curve(intervals_df)


def machine_operating_modes(
    spark: SparkSession, data_dir: str, *, modes: int = 4
) -> DataFrame:
    """Cluster machines into operating modes using their non-drifting sensors."""
    inputs = Inputs(spark, data_dir)
    return unsupervised.cluster_operating_modes(
        inputs.table("sensor_feed"), inputs.ranges(), modes
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored reading by its Mahalanobis distance from the healthy inspection cases."""
    inputs = Inputs(spark, data_dir)
    healthy_df = inputs.labelled_cases().where(col("failure") == 0)
    distance = unsupervised.mahalanobis_distance(healthy_df)
    return flatten(inputs.history()).select(
        "id", "id_machine", distance.alias("distance")
    )
