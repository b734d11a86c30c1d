import pytest

from tessera.plans.production import features as pf
from tests.conftest import assert_same_rows

CASES = [
    ("column_name_codes", pf.column_name_codes, pf.COLUMN_NAME_CODES_SQL),
    ("drop_constant_columns", pf.drop_constant_columns, pf.DROP_CONSTANT_COLUMNS_SQL),
    ("level_vocabulary", pf.level_vocabulary, pf.LEVEL_VOCABULARY_SQL),
    ("important_features", pf.important_features, pf.IMPORTANT_FEATURES_SQL),
    ("row_numeric_summary", pf.row_numeric_summary, pf.ROW_NUMERIC_SUMMARY_SQL),
    ("row_date_summary", pf.row_date_summary, pf.ROW_DATE_SUMMARY_SQL),
    ("row_time_change", pf.row_time_change, pf.ROW_TIME_CHANGE_SQL),
    ("row_categorical_summary", pf.row_categorical_summary, pf.ROW_CATEGORICAL_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("name,job,sql", CASES[4:], ids=[c[0] for c in CASES[4:]])
def test_matches_sql_at_small_scale(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
