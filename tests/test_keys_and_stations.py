import os

from pyspark.sql import functions as F
from tessera.operators.evaluation import confusion, cutoff_curve
from tessera.plans import reports
from tessera.plans.production import features, stations
from tessera.sources.delivery import import_production_csv
from tessera.sources.io import sink_csv
from tests.conftest import assert_same_rows, duck


def test_unmatched_keys_match_sql(spark, odd):
    assert_same_rows(reports.unmatched_keys(spark, odd), reports.UNMATCHED_KEYS_SQL, odd)


def test_station_failure_rates_match_a_count_per_station(spark, odd):
    tables = {f: duck(odd).execute(f"SELECT * FROM {f}_train").df().set_index("Id") for f in ("numeric", "date", "categorical")}
    label = tables["numeric"]["Response"]
    want = {}
    for table in tables.values():
        present = table.notna().reindex(label.index, fill_value=False)
        for c in table.columns.drop("Response", errors="ignore"):
            at = tuple(int(x[1:]) for x in c.split("_")[:2])
            want[at] = want.get(at, False) | present[c]
    got = {(r.line, r.station): (r.n_parts, r.n_failed) for r in stations.station_failure_rates(spark, odd).collect()}
    assert got == {at: (int(p.sum()), int(label[p].sum())) for at, p in want.items()}


def test_target_encode_gives_unseen_values_the_overall_rate(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    # Part 4 has a label but no categorical row, part 5 the reverse: neither counts in a rate.
    save("numeric_train", [(1, 1), (2, 0), (3, 0), (4, 1)], "Id long, Response int")
    save("categorical_train", [(1, "nan"), (2, "nan"), (3, ""), (5, "x")], "Id long, c string")
    save("categorical_test", [(6, "x"), (7, None), (8, "NAN"), (9, "")], "Id long, c string")
    got = {r.Id: r.c for r in features.target_encode(spark, str(tmp_path)).collect()}
    third = 1 / 3
    assert got == {1: 0.5, 2: 0.5, 3: 0.0, 5: third, 6: third, 7: None, 8: third, 9: 0.0}


def test_csv_delivery_is_stored_unchanged(spark, tmp_path):
    # Made-up cells that a careless reader would change.
    texts = ["", None, " a ", "a,b", 'say "x"', '"', "\\", "two\nlines", "NULL", "nan", "#1"]
    for family in ("numeric", "date", "categorical"):
        for split in ("train", "test"):
            cells = texts if family == "categorical" else [None, 0.1, -0.0, 0.0, 1e300]
            kind = "string" if family == "categorical" else "double"
            df = spark.createDataFrame([(i, c, None) for i, c in enumerate(cells)], f"Id long, c {kind}, empty {kind}")
            if family == "numeric" and split == "train":
                df = df.withColumn("Response", F.lit(1))
            sink_csv(df, os.path.join(tmp_path, f"{family}_{split}"))
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in import_production_csv(spark, str(tmp_path)).collect()}
    assert report["categorical_test", "c"] == ("string", 11, 1, 10)
    assert report["categorical_test", "empty"] == ("string", 11, 11, 0)
    assert report["date_train", "c"] == ("double", 5, 1, 3)
    assert report["numeric_train", "Response"] == ("int", 5, 0, 1) and len(report) == 19
    from tessera.sources.delivery import family_schema
    from tessera.sources.io import scan_csv_typed

    folder = os.path.join(tmp_path, "categorical_test")
    read = scan_csv_typed(spark, folder, family_schema(spark, folder, "categorical"))
    assert {r.Id: r.c for r in read.collect()} == dict(enumerate(texts))


def test_cutoff_curve_equals_confusion_at_every_cutoff(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 1), (0.1, 0)], "s double, y int")
    rows = cutoff_curve(scored, "y", "s").collect()
    assert [r.cutoff for r in rows if r.is_best] == [0.9] and len(rows) == 4
    for r in rows:
        want = confusion(scored.withColumn("p", (F.col("s") >= r.cutoff).cast("int")), "y", "p").first()
        assert (r.tp, r.fp, r.tn, r.fn) == (want.tp, want.fp, want.tn, want.fn) and abs(r.mcc - want.mcc) < 1e-12


def test_parts_carry_station_numbers_only(spark, sf0001):
    plan = stations.station_failure_rates(spark, sf0001)._jdf.queryExecution().analyzed().toString()
    assert "array_distinct" in plan and "struct(" not in plan
