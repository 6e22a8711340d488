"""Results do not depend on the session time zone: days, hours and minutes are UTC."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.plans import history, topic
from clicktally.plans.lateness import hot_key_share


def _portable(df):
    """Rows with timestamps as epoch microseconds, so collecting does not apply any zone."""
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("query", [topic.page_view_partition_impact, topic.distinct_users_per_postcode_day,
                                   history.tumbling_window, history.postcode_hour_rollup, hot_key_share,
                                   topic.arrival_throughput], ids=lambda q: q.__name__)
def test_same_result_in_any_session_zone(spark, data_dir, query):
    root = f"{data_dir}/sf0.001"
    utc = _portable(query(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = _portable(query(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
