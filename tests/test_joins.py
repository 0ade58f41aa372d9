import pytest
from pyspark.sql import functions as F

from dialhouse.operators.joins import join_skewed
from dialhouse.session import session_settings
from tests.helpers import final_plan

# Lower the size thresholds so thousands of rows behave like billions would under the defaults.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_splits_skewed_partition_between_aggregations(spark, how):
    events = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    key_counts = events.groupBy("key").count().filter("key % 2 = 0")
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        joined = join_skewed(events, key_counts, "key", how)
        assert "skew=true" in final_plan(
            joined.groupBy("key").agg(F.max(F.hash(*joined.columns)))
        )
