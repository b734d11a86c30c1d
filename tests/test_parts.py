import tempfile

from tessera.sources.parts import bucket_families, joined_families


def test_bucketed_families_join_without_exchange(spark, odd):
    location = tempfile.mkdtemp(prefix="tessera-parts-")
    bucket_families(spark, odd, "tessera_test_parts", location, buckets=4)
    joined = joined_families(spark, "tessera_test_parts")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan
        n = spark.table("tessera_test_parts.date").count()
        assert joined.count() == n
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
