"""Test that training partition sizes stay bounded as the dataset grows."""

from pyspark.sql.functions import spark_partition_id

from fleetspark.models.training import TRAINING_PARTITIONS, cached_for_training


def test_partition_count_scales_with_training_set_size(spark):
    def get_partition_sizes(row_count):
        with cached_for_training(spark.range(row_count).toDF("case_id")) as cases_df:
            return [
                row["count"]
                for row in cases_df.groupBy(spark_partition_id()).count().collect()
            ]

    assert len(get_partition_sizes(1000)) == TRAINING_PARTITIONS
    partition_sizes = get_partition_sizes(2_000_000)
    assert sum(partition_sizes) == 2_000_000 and max(partition_sizes) < 300_000
