import struct

import pytest
import zstandard
from tessera.llm import warc
from tests.conftest import assert_same_rows


def test_pages_match_reference(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_rows(warc.page_archive(spark, root), warc.PAGE_ARCHIVE_SQL, root)


def test_round_trip(spark, tmp_path):
    same = "é" * 60
    rows = [(5, "http://a/\r\nX: y", same, 0), (3, None, same, 0), (3, None, same, 0), (None, "u", same, 0), (-9, "v", "short", 0),
            (8, "v", "short", 0), (1, "w", None, 0), (2, "w", "", 0), (4, "long", "<p>\r\n\r\n" * 400_000, 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, first int")
    written = warc.write_archives(df, f"file:{tmp_path}/a").collect()
    got = warc.read_archives(spark, f"file:{tmp_path}/a").collect()
    assert sum(r.records for r in written) == len(got) == len(rows)
    assert sorted(((r.page_id, r.payload and r.payload.decode(), r.record_type, r.refers_to) for r in got), key=str) == sorted([
        (5, None, "revisit", 3), (3, same, "response", None), (3, same, "response", None), (None, None, "revisit", 3),
        (-9, "short", "response", None), (8, "short", "response", None), (1, b"", "response", None), (2, b"", "response", None),
        (4, rows[-1][2], "response", None)], key=str)
    assert {r.payload_bytes for r in got if r.record_type == "revisit"} == {120}
    assert warc.write_archives(df.limit(0), f"file:{tmp_path}/b").count() == 0


def test_damage_is_reported():
    row = {"page_id": 1, "url": "u", "html": "text", "payload_bytes": 4, "record_type": "response", "refers_to": None,
           "payload_digest": "982d9e3eb996f559e633f4d194def3761d909f5a3b647d1a851fead67c32c9d1"}
    record = warc.encode_record(row, "2030-01-01T00:00:00Z")
    pack = lambda *r: struct.pack("<II", warc.DICTIONARY_FRAME, 0) + b"".join(map(zstandard.ZstdCompressor().compress, r))
    assert [r["payload"] for r in warc.archive_records(pack(record, record))] == [b"text"] * 2
    for bad in (record.replace(b"text\r", b"tent\r"), record[:-1], record.replace(b"WARC/", b"WORK/")):
        with pytest.raises(ValueError):
            list(warc.archive_records(pack(bad)))
    with pytest.raises(ValueError):
        list(warc.archive_records(pack(record)[:-3]))
