import os
import tempfile

from pyspark.sql import types as T

from tessera.session import work_path
from tessera.sources import io


def test_csv_round_trip_keeps_types_and_nulls(spark):
    schema = T.StructType([T.StructField("Id", T.LongType()), T.StructField("x", T.DoubleType()),
                           T.StructField("c", T.StringType())])
    rows = [(1, 1.5, "T1"), (2, None, None), (3, float("nan"), "T-2147483648")]
    df = spark.createDataFrame(rows, schema)
    folder = tempfile.mkdtemp(prefix="tessera-csv-")
    io.sink_csv(df, os.path.join(folder, "t"))
    typed = io.scan_csv_typed(spark, os.path.join(folder, "t"), schema)
    assert sorted(typed.collect()) == sorted([(1, 1.5, "T1"), (2, None, None), (3, None, "T-2147483648")])
    inferred = io.scan_csv(spark, os.path.join(folder, "t"), ["Id", "x"])
    assert dict(inferred.dtypes) == {"Id": "int", "x": "double"}
    files = io.scan_csv_directory(spark, os.path.join(folder, "t"), schema)
    assert files.count() == 3
    io.sink_csv(df, os.path.join(folder, "nokey"), keep_key=False)
    assert io.scan_csv(spark, os.path.join(folder, "nokey")).columns == ["x", "c"]
    s = io.header_schema(spark, [os.path.join(folder, "t", f) for f in os.listdir(os.path.join(folder, "t"))
                                 if f.endswith(".csv")][0], ["c"])
    assert [f.dataType for f in s.fields] == [T.LongType(), T.DoubleType(), T.StringType()]


def test_types_are_found_from_all_cells(spark):
    # Made-up cells, each column with one that decides its type.
    rows = [("1", "1", "2030-01-02 03:04:05", "1", None, "NaN", "2030-01-02 03:04:05", "9" * 30, ' a, "b" \n'),
            ("-7", "2.5e3", "2030-12-31 00:00:00", "x", None, "1.5", "2030-02-30 00:00:00", "1", ""), (None,) * 9]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(9)))
    folder = work_path(spark, "untyped")
    io.sink_csv(df.repartition(3), folder)
    got = io.scan_csv_found(spark, folder)
    assert [t for _, t in got.dtypes] == ["bigint", "double", "timestamp_ntz", "string", "double", "string", "string", "double", "string"]
    assert {r.c8 for r in got.collect()} == {' a, "b" \n', "", None} and {r.c0 for r in got.collect()} == {1, -7, None}
