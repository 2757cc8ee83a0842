import base64
import gzip
import hashlib
import random

from riskframes.llm import warc

PAGES = "page_id long, url string, html string, payload string, first string"


def test_pages_survive_the_archive(spark, tmp_path):
    rng = random.Random(4)
    # Made-up pages: some hold what looks like the start of a record.
    bodies = [None, "", "WARC/1.1\r\n", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb", "\r\nWARC/1.1\r\n" * 3, "é😀" * 3000, "x" * 20000, "same", "same", "same", ""]
    bodies += ["".join(rng.choice("ab\r\n<é") for _ in range(rng.randint(1, 9000))) for _ in range(40)]
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://a.example/é\r\n{i}", b, "clash", "clash") for i, b in enumerate(bodies)], PAGES)
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path, segment_bytes=1500)
    records = warc.read_records(spark, path)
    assert {"response", "revisit", "continuation"} == {r.type for r in records.select("type").distinct().collect()}
    got = {r.record_id: r for r in warc.reassemble(records).collect()}
    assert len(got) == len(bodies)
    first = {}
    for i, body in enumerate(bodies):
        data, row = (body or "").encode(), got[f"urn:page:{i}"]
        origin = first.setdefault(data, i)
        assert row.intact and row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if origin == i:
            assert row.type == "response" and row.payload == data and row.refers_to is None
        else:
            assert row.type == "revisit" and row.refers_to == f"urn:page:{origin}"


def test_missing_segments_are_reported(spark, tmp_path):
    path = str(tmp_path / "archive")
    pages = spark.createDataFrame([(1, None, "x" * 5000, None, None), (2, None, "y" * 5000, None, None), (3, None, "z" * 9, None, None)], PAGES)
    warc.write_archive(pages, path, segment_bytes=1000)
    records = warc.read_records(spark, path)
    lost = records.where("NOT (origin_id = 'urn:page:1' AND segment = 3) AND NOT (origin_id = 'urn:page:2' AND total_length IS NOT NULL)")
    assert {r.record_id: r.intact for r in warc.reassemble(lost).collect()} == {"urn:page:1": False, "urn:page:2": False, "urn:page:3": True}


def test_small_payloads_are_stored_again_and_empty_tables_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "ab", None, None), (2, None, "ab", None, None)], PAGES)
    warc.write_archive(pages, str(tmp_path / "a"), min_revisit_bytes=3)
    assert {r.type for r in warc.read_records(spark, str(tmp_path / "a")).collect()} == {"response"}
    warc.write_archive(pages.limit(0), str(tmp_path / "b"))
    assert warc.reassemble(warc.read_records(spark, str(tmp_path / "b"))).count() == 0


def test_chunk_framing():
    assert warc.dechunk(warc.chunked(b"a" * 40000)) == b"a" * 40000
    assert warc.dechunk(b"5;name=x\r\nhello\r\n0\r\n\r\n") == b"hello"
    assert warc.dechunk(b"5\r\nhel") is None and warc.dechunk(b"zz\r\n") is None


def test_records_left_together_come_apart():
    first = warc.page_records("urn:page:1", None, b"a\r\n\r\n" * 9, None, "2020-01-01T00:00:00Z")[0]
    second = warc.page_records("urn:page:2", None, b"", None, "2020-01-01T00:00:00Z")[0]
    assert [r[0] for r in warc._parse([b"\r\n\r\n".join([first, second, b""])])] == ["urn:page:1", "urn:page:2"]


def test_both_versions_are_read_and_pages_may_hold_a_signature(spark, tmp_path):
    # Made-up records as other tools write them: payloads are not framed, so a signature stands in one piece.
    bodies = [b"first", b"a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nb\r\n\r\nWARC/1.1\r\n", b"", b"ends with lines\r\n\r\n", b"last"]
    records = []
    for i, body in enumerate(bodies):
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
        head = f"WARC/1.{i % 2}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{i}>\r\nContent-Length: {len(block)}\r\n\r\n"
        records.append(head.encode() + block + b"\r\n\r\n")
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(r.replace(b"urn:x:", b"urn:y:") for r in records))
    got = {r.record_id: r.payload for r in warc.reassemble(warc.read_records(spark, str(tmp_path))).collect()}
    assert got == {f"urn:{kind}:{i}": body for kind in "xy" for i, body in enumerate(bodies)}
