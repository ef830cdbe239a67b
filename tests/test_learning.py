from datetime import timedelta

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, xxhash64

from fleetspark.functions.clock import TICK
from fleetspark.models import selection
from fleetspark.models.training import (
    MODEL_FAMILIES,
    Candidate,
    TrainedModel,
    fit,
    split_by_date,
)
from fleetspark.models.unsupervised import mahalanobis_distance, cluster_operating_modes
from fleetspark.plans import learning, scoring
from fleetspark.plans.inputs import PRODUCTION_MODEL, REPORT_TIME, Inputs
from fleetspark.plans.maps import explain_failures, scored_devices
from fleetspark.plans.views import named_subquery
from fleetspark.schemas import FEATURES, FEED_SCHEMA
from fleetspark.sources.store import Store
from tests.support import (
    assert_rows,
    time_at,
    create_df,
    run_query,
    read_rows,
    write_tables,
)

BEFORE_CUTOFF_FILTER = "observed_at < '2021-08-10 00:00Z'"
METRICS_SCHEMA = "model string, auc double"


def compute_pairwise_auc(rows, score_col="failure_probability"):
    positives = np.array([row[score_col] for row in rows if row.failure == 1])[:, None]
    negatives = np.array([row[score_col] for row in rows if row.failure == 0])
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_trained_forest_meets_holdout_auc_threshold(spark, data_dir, store):
    rows = learning.train_failure_model(spark, data_dir, target=store.root).collect()
    holdout = run_query(
        data_dir,
        f"SELECT case_id, failure FROM labelled_cases WHERE NOT {BEFORE_CUTOFF_FILTER}",
    )
    assert sorted(row[:2] for row in rows) == sorted(holdout)
    assert all(row.prediction == (row.failure_probability > 0.5) for row in rows)
    assert compute_pairwise_auc(rows) >= 0.88
    assert store.read("quality", METRICS_SCHEMA).first().auc == pytest.approx(
        compute_pairwise_auc(rows)
    )


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_new_model_scores_after_session_uses_observation(spark, tiny_dir, family):
    spark.range(1).observe(Observation(), count("*")).collect()
    cases = Inputs(spark, tiny_dir).labelled_cases()
    params = {"maxIter": 2} if family == "boosted_trees" else {}
    assert fit(cases, Candidate(family, params)).area_under_roc(cases) > 0.5


def test_scores_are_unchanged_by_training_order_partitioning_and_reload(
    spark, tiny_dir, store
):
    cases = Inputs(spark, tiny_dir).labelled_cases()
    train_df, _ = split_by_date(cases, learning.HOLDOUT_START)
    fit(train_df.orderBy(desc("case_id")).repartition(5)).save(store, "model")
    reloaded = TrainedModel.load(store, "model").score(cases)
    columns = ("case_id", "failure_probability")
    assert_rows(
        reloaded.select(*columns), fit(train_df).score(cases).select(*columns).collect()
    )


def test_model_does_not_depend_on_core_count(spark, data_root, monkeypatch):
    cases = Inputs(spark, str(data_root / "sf0.1")).labelled_cases()
    assert cases.count() > 20_000
    scores = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = fit(
            cases.repartition(cores), Candidate(settings={"numTrees": 3, "maxDepth": 4})
        )
        scores.append(
            sorted(
                model.score(cases).select("case_id", "failure_probability").collect()
            )
        )
    assert scores[0] == scores[1]


@pytest.mark.parametrize("family", selection.SEARCH_SPACE)
def test_model_loaded_by_name_matches_pipeline_scores(spark, tiny_dir, store, family):
    inputs = Inputs(spark, tiny_dir)
    cases = inputs.labelled_cases()
    trained = fit(
        cases, Candidate(family, selection.SEARCH_SPACE[family][0], FEATURES[::-1]), 1
    )
    trained.save(store, "mine")
    model = inputs.models(store).load("mine")
    columns = ("case_id", "failure_probability")
    assert_rows(
        model.score(cases).select(*columns),
        trained.score(cases).select(*columns).collect(),
    )
    assert model.explain(cases).where("contribution > 0").count() > 0


def test_better_model_is_promoted_and_both_remain_usable(spark, data_dir, tmp_path):
    tables = {
        name: read_rows(data_dir, name) for name in ("failure_cases", "device_metrics")
    }
    constant_model = [(1, PRODUCTION_MODEL, 1, True, "", 0.0, 0.0, 1, 1, 0.25)]
    input_dir = write_tables(tmp_path, forest_nodes=constant_model, **tables)
    store = Store(spark, f"{input_dir}/models")
    rows = learning.promote_failure_model(spark, input_dir, target=store.root).collect()
    assert all(
        row.promoted and row.served_probability == row.new_probability for row in rows
    )
    assert (rows[0].old_auc, rows[0].old_probability) == (0.5, 0.25)
    assert (
        0.88
        <= rows[0].new_auc
        == pytest.approx(compute_pairwise_auc(rows, "new_probability"))
    )

    aucs = dict(
        scoring.stored_model_evaluation(spark, input_dir)
        .select("model_name", "auc")
        .collect()
    )
    assert (
        aucs["failure_candidate"] == aucs["production"] > 0.88 > aucs[PRODUCTION_MODEL]
    )
    assert (
        scoring.alert_threshold_curve(spark, input_dir, model_name="failure_candidate")
        .first()
        .caught
    )
    assert (
        scoring.compare_stored_models(spark, input_dir, new="failure_candidate").count()
        == 2
    )
    assert (
        explain_failures(spark, input_dir, model_name="failure_candidate").count() > 0
    )
    statement = "SELECT DISTINCT production(struct(*)) - failure_candidate(struct(*)) FROM readings"
    assert_rows(named_subquery(spark, input_dir, statement=statement), [(0.0,)])

    # Retraining on the same cases yields an identical candidate, so it is not promoted.
    rerun = learning.promote_failure_model(spark, input_dir, target=store.root).first()
    assert not rerun.promoted and rerun.served_probability == rerun.old_probability
    releases = store.read("releases", "old_model string, promoted boolean")
    assert_rows(releases, [(PRODUCTION_MODEL, True), ("failure_candidate", False)])


def test_split_requires_at_least_one_machine_per_fold(spark, tiny_dir):
    cases = Inputs(spark, tiny_dir).labelled_cases()
    three_machine_df = cases.withColumn(
        "id_machine", nullif(col("case_id") % 3, lit(0)).cast("string")
    )
    assert [
        split.test.isEmpty()
        for split in selection.split_by_machine(three_machine_df, 3)
    ] == [False] * 3
    with pytest.raises(ValueError, match="too few machines"):
        selection.split_by_machine(three_machine_df, 4)


def test_training_handles_single_class_and_all_null_feature(spark, tiny_dir):
    cases = Inputs(spark, tiny_dir).labelled_cases().where("failure = 0")
    cases = cases.withColumn("iron_fe", lit(None).cast("double"))
    assert {row.failure_probability for row in fit(cases).score(cases).collect()} == {
        0.0
    }
    with pytest.raises(ValueError, match="no labelled cases"):
        fit(cases.limit(0))


def test_folds_never_share_a_machine(spark, tiny_dir):
    cases = Inputs(spark, tiny_dir).labelled_cases()
    splits = selection.split_by_machine(cases, folds=3)
    assert sum(split.test.count() for split in splits) == cases.count()
    for split in splits:
        train_machines = split.training.cases.select("id_machine")
        assert train_machines.intersect(split.test.select("id_machine")).count() == 0


def test_grid_search_saves_best_model(spark, data_dir, store):
    rows = learning.tune_failure_model(spark, data_dir, target=store.root).collect()
    assert [row[:2] for row in rows] == [(20, 4), (20, 8), (50, 4), (50, 8)]
    assert {row.cases for row in rows} == {
        len(run_query(data_dir, "SELECT 1 FROM labelled_cases"))
    }
    (best,) = (row for row in rows if row.chosen)
    assert best.mean_auc == max(row.mean_auc for row in rows) >= 0.88
    forest = TrainedModel.load(store, learning.TRAINED_MODEL).pipeline.stages[-1]
    assert (forest.getNumTrees, forest.getMaxDepth()) == best[:2]


def test_model_search_covers_families_features_and_hyperparameters(spark, data_dir):
    budget = timedelta(minutes=10)
    rows = learning.auto_select_failure_model(spark, data_dir, budget=budget).collect()
    assert {row.step for row in rows} == {"family", "sensors", "settings"}
    assert {row.family for row in rows} == set(selection.SEARCH_SPACE)
    (best,) = (row for row in rows if row.chosen)
    assert best.validation_auc == max(row.validation_auc for row in rows)
    assert best.held_out_auc >= 0.88


def test_zero_time_budget_still_produces_a_model(spark, tiny_dir):
    rows = learning.auto_select_failure_model(
        spark, tiny_dir, budget=timedelta(0)
    ).collect()
    outcomes = [(row.status, row.chosen) for row in rows]
    assert outcomes == [("finished", True)] + 8 * [("not_started", False)]
    assert (rows[0].family, rows[0].refitted) == ("decision_tree", False)


def test_running_job_is_cancelled_when_time_budget_expires(spark):
    long_running_df = spark.range(2**62).agg(F.max(xxhash64("id")))
    with selection.Budget(spark, seconds=2) as budget:
        assert budget.run(spark.range(3).count) == 3
        assert budget.run(long_running_df.collect) is None
    assert spark.range(3).count() == 3


def test_sensors_are_ranked_by_importance_and_top_four_meet_auc_threshold(
    spark, data_dir, store
):
    rows = learning.sensor_importance(spark, data_dir, target=store.root).collect()
    counts = run_query(
        data_dir,
        f"SELECT feature, count() FROM case_values WHERE {BEFORE_CUTOFF_FILTER} GROUP BY feature",
    )
    assert {row.feature: row.training_values for row in rows} == dict(counts)
    assert sum(row.importance for row in rows) == pytest.approx(1)
    ranked = sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert [row.importance_rank for row in ranked] == list(range(1, 13))
    assert (
        dict(store.read("quality", METRICS_SCHEMA).collect())["best 4 sensors"] >= 0.86
    )


def test_trained_model_mostly_agrees_with_stored_model(spark, data_dir):
    stored = Inputs(spark, data_dir).scored_current(REPORT_TIME, TICK, PRODUCTION_MODEL)
    stored_predictions = {
        row.id: row.failure_probability > 0.5 for row in stored.collect()
    }
    rows = learning.failure_map_trained_model(spark, data_dir).collect()
    assert sorted(row.reading_id for row in rows) == sorted(stored_predictions)
    assert (
        np.mean([row.prediction == stored_predictions[row.reading_id] for row in rows])
        >= 0.8
    )
    for row in rows:
        is_alert = row.prediction == 1 and row.prediction_probability >= 0.8
        assert (row.in_heat, row.style) == (is_alert, "red" if is_alert else "green")


def test_operating_mode_clustering_converges(spark, data_dir):
    expected = run_query(
        data_dir,
        "SELECT id_machine, list(mean ORDER BY sensor) FROM ("
        " SELECT id_machine, sensor, avg((value - low_value) / (high_value - low_value)) AS mean"
        " FROM feed_values WHERE id_machine IS NOT NULL AND NOT drifts GROUP BY ALL"
        ") GROUP BY 1 HAVING count() = 7 ORDER BY 1",
    )
    rows = sorted(learning.machine_operating_modes(spark, data_dir).collect())
    assert [row.id_machine for row in rows] == [machine for machine, _ in expected]
    profiles = np.array([profile for _, profile in expected])
    modes = np.array([row.mode_id for row in rows])
    centroids = np.array([profiles[modes == mode].mean(axis=0) for mode in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), modes]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == modes).mean() >= 0.99
    assert (assigned_distances**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize(
    ("distinct", "modes"), [(0, 0), (1, 1), (3, 3), (4, 4), (9, 4)]
)
def test_mode_count_is_capped_by_distinct_profile_count(
    spark, tiny_dir, distinct, modes
):
    values = [0.0] * 200 * (distinct > 0) + [float(level) for level in range(distinct)]
    feed = create_df(
        spark,
        FEED_SCHEMA,
        [(n, time_at(0), f"M{n}", None, *[v] * 12) for n, v in enumerate(values)],
    )
    assignments = cluster_operating_modes(
        feed, Inputs(spark, tiny_dir).ranges()
    ).collect()
    assert len({row.mode_id for row in assignments}) == modes


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    columns = ", ".join(FEATURES)
    cases = run_query(
        data_dir, f"SELECT {columns} FROM failure_cases WHERE failure = 0"
    )
    baseline = np.array(cases, float)
    baseline = baseline[np.isfinite(baseline).all(axis=1)]
    readings = np.array(
        run_query(data_dir, f"SELECT {columns} FROM readings ORDER BY id"), float
    )
    centred = readings - baseline.mean(axis=0)
    expected = np.sqrt(
        (centred @ np.linalg.inv(np.cov(baseline.T)) * centred).sum(axis=1)
    )
    rows = sorted(learning.reading_anomaly_scores(spark, data_dir).collect())
    np.testing.assert_allclose(
        np.array([row.distance for row in rows], float), expected, 1e-9
    )


def test_distances_are_scale_invariant_and_require_invertible_covariance(
    spark, tiny_dir
):
    cases = Inputs(spark, tiny_dir).labelled_cases()

    def compute_distances(df):
        return df.select("case_id", mahalanobis_distance(df).alias("distance"))

    rescaled = cases.withColumn("iron_fe", col("iron_fe") * 1e-12)
    assert_rows(compute_distances(rescaled), compute_distances(cases).collect())
    for column in (lit(0.1), col("mill_rpm") * 3 - col("silicon_si")):
        assert (
            compute_distances(cases.withColumn("iron_fe", column)).dropna().count() == 0
        )
