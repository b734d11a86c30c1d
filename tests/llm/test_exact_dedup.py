from tessera.llm import exact_dedup
from tests.conftest import assert_same_rows


def test_documents_match_reference(spark, sf001, odd):
    got = exact_dedup.document_copies(spark, sf001).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert_same_rows(got, exact_dedup.DOCUMENT_COPIES_SQL, sf001)
    assert exact_dedup.document_copies(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_odd_rows(spark):
    long = "word " * 50_000
    rows = [(1, "a", 0), (2, "a", 0), (3, None, 0), (4, "", 0), (5, long, 0), (6, long + "x", 0), (7, long, 0),
            (8, "b", 0), (8, "b", 0), (None, "c", 0), (None, "c", 0), (9, "c", 0), (10, "d", 0), (10, "e", 0), (11, "A", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bytes int")
    got = exact_dedup.exact_duplicates(df).collect()
    assert len(got) == len(rows)
    kept = sorted(str(r.doc_id) for r in got if r.kept)
    assert kept == sorted(["2", "4", "7", "6", "8", "9", "10", "10", "11"])
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got if r.doc_id in (1, 3, 8, None)} == {
        (1, 2, 2), (3, 4, 2), (8, 8, 2), (None, 9, 3)}
    assert exact_dedup.exact_duplicates(df.limit(0)).count() == 0
