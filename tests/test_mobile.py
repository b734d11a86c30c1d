import re

from pyspark.sql import functions as F

from tessera.plans import mobile, reports
from tests.conftest import assert_same_rows, duck


def test_device_time_span(spark, odd):
    df = mobile.device_time_span(spark, odd)
    assert_same_rows(df, mobile.DEVICE_TIME_SPAN_SQL, odd)
    assert df.where(F.col("span_s") != F.col("last_offset_s") - F.col("first_offset_s")).count() == 0


def test_label_encode_groups(spark, sf001):
    assert_same_rows(mobile.label_encode_groups(spark, sf001), mobile.LABEL_ENCODE_GROUPS_SQL, sf001)


def test_distinct_key_counts(spark, odd):
    assert_same_rows(reports.distinct_key_counts(spark, odd), reports.DISTINCT_KEY_COUNTS_SQL, odd)


def test_global_extrema(spark, odd):
    assert_same_rows(reports.global_extrema(spark, odd), reports.GLOBAL_EXTREMA_SQL, odd)


def test_approx_distinct_within_bound(spark, odd):
    got = {(r.table_name, r.column_name): r.approx_distinct for r in reports.approx_distinct_counts(spark, odd).collect()}
    con = duck(odd)
    for (t, c), est in got.items():
        exact = con.execute(f'SELECT count(DISTINCT "{c}") FROM {t}').fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact and est >= 1


def test_skew_aware_lookup_equals_plain_join(spark):
    from tessera.operators.joins import skew_aware_lookup

    fact = spark.createDataFrame([(i, 1 if i % 3 else (i % 50)) for i in range(3000)] + [(9999, None)],
                                 "event_id long, app_id long")
    dim = spark.createDataFrame([(a, a * 10) for a in range(0, 40)], "app_id long, v long")
    got = skew_aware_lookup(fact, dim, "app_id", "left", hot_share=0.05)
    want = fact.join(dim, "app_id", "left")
    assert sorted(got.select("event_id", "app_id", "v").collect()) == sorted(want.select("event_id", "app_id", "v").collect())


def _tiny_mobile_tables(spark):
    """Made-up tables for the test: two apps, two events with apps, one phone with three events."""
    import tempfile

    root = tempfile.mkdtemp(prefix="tessera-mobile-")
    tables = {
        "app_label_pairs": ([(1, 2), (1, 2), (1, 10), (2, 10)], "app_id long, label_id int"),
        "app_activity": ([(100, 1, 1), (100, 2, 0), (101, 2, 1), (101, 9, 1)], "event_id long, app_id long, is_active int"),
        "device_events": ([(100, 7, "2016-05-01 00:00:00", 3.0, 4.0), (101, 7, "2016-05-01 06:00:00", 0.0, 0.0),
                           (102, 7, "2016-05-02 00:00:05", 6.0, 8.0)],
                          "event_id long, device_id long, timestamp string, longitude double, latitude double"),
        "phone_models": ([(7, "b", "m")], "device_id long, phone_brand string, device_model string"),
        "device_groups": ([(7, "M", 30, "M28-31")], "device_id long, gender string, age int, group string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root
