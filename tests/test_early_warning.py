import pytest

from fleetspark.models.early_warning import build_warning_candidate
from fleetspark.plans.inputs import REPORT_TIME
from fleetspark.plans.learning import train_early_warning_model
from fleetspark.schemas import VOLTAGE
from fleetspark.sources.store import Store
from tests.support import assert_rows, time_at, run_query, read_rows, write_tables
from tests.test_cut_over import make_feed_row
from tests.test_maps import STUMP

HELD_OUT_EXAMPLES_SQL = """-- uses: feed scoring
WITH closings AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, received_at) AS tick_start FROM scored
    QUALIFY row_number() OVER (
        PARTITION BY id_machine, tick_start ORDER BY received_at DESC, reading_no DESC) = 1
)
SELECT a.reading_no, a.id_machine, a.tick_start, a.p, max(b.red::INTEGER)
FROM closings AS a JOIN closings AS b ON a.id_machine = b.id_machine
    AND b.tick_start > a.tick_start AND b.tick_start <= a.tick_start + INTERVAL 1 MINUTE
WHERE NOT a.red AND a.received_at >= TIMESTAMP '2021-09-01 00:22:00'
GROUP BY ALL
"""


@pytest.fixture
def run(spark, tiny_dir, tmp_path_factory):
    def train_on_feed(feed, **options):
        tables = {
            "forest_nodes": STUMP,
            "sensor_ranges": read_rows(tiny_dir, "sensor_ranges"),
        }
        folder = write_tables(
            tmp_path_factory.mktemp("feed"), sensor_feed=feed, **tables
        )
        return train_early_warning_model(
            spark, folder, held_out_from=REPORT_TIME, **options
        )

    return train_on_feed


def test_held_out_examples_match_sql_self_join(spark, data_dir):
    result = train_early_warning_model(spark, data_dir)
    assert_rows(
        result.drop("warning_probability"), run_query(data_dir, HELD_OUT_EXAMPLES_SQL)
    )
    assert (
        result.where("warning_probability BETWEEN 0 AND 1").count()
        == result.count()
        > 0
    )


def test_early_warning_auc_exceeds_failure_forest_baseline(spark, data_root, store):
    train_early_warning_model(spark, str(data_root / "sf0.1"), target=store.root)
    auc_by_model = dict(store.read("quality", "model string, auc double").collect())
    assert auc_by_model["early_warning"] > max(auc_by_model["failure_forest"], 0.87)


def test_falls_back_to_failure_score_without_training_examples(run):
    feed = [
        make_feed_row(1, 0, "A", 250.0),
        make_feed_row(2, 9, "A"),
        make_feed_row(3, 10, "A"),
        make_feed_row(4, 79, "A", 250.0),
    ]
    feed += [
        make_feed_row(5, 0, "B"),
        make_feed_row(6, 70, "B"),
        make_feed_row(7, 0, None),
        make_feed_row(8, 10, None),
    ]
    expected = [
        (2, "A", time_at(0), 0.125, 0, 0.125),
        (3, "A", time_at(10), 0.125, 1, 0.125),
    ]
    assert_rows(run(feed), expected)


def test_future_readings_do_not_leak_into_features_or_model(spark, run):
    def collect_features_and_predictions(future_voltage):
        store = Store(spark)
        feed = [
            make_feed_row(n, 10 * n, "A", 100.0 + n if n < 3 else future_voltage)
            for n in range(-30, 10)
        ]
        predictions = run(feed, target=store.root).select(
            "reading_no", "warning_probability"
        )
        feature_schema = ", ".join(
            f"{name} double" for name in build_warning_candidate([VOLTAGE]).features
        )
        examples = store.read("warning_examples", f"reading_no long, {feature_schema}")
        return sorted(
            examples.join(predictions, "reading_no").where("reading_no < 3").collect()
        )

    baseline = collect_features_and_predictions(100.0)
    assert len(baseline) == 3 and baseline == collect_features_and_predictions(250.0)
