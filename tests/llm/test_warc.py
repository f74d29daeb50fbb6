"""Web archives: exact round trip, and which records revisit which."""

import gzip
import hashlib

from catload.llm import warc as W


def test_round_trip(spark, scratch_dir):
    big, tricky = "<p>é 漢字</p>" * 20, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9
    rows = [(5, "http://a/5", big), (2, "http://a/2", big), (9, None, big), (3, "http://b/x\ny", "small"), (4, "u", "small"), (6, "u", None), (7, "u", ""),
            (8, "u", tricky), (10, "u", tricky + "\r\n"), (11, "u", "z" * 3_000_000), (12, "u", "y" * 100), (13, "u", "y" * 100), (12, "u", "y" * 100), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS first_id")
    W.write_archives(pages.repartition(3), scratch_dir)
    got = W.read_archives(spark, scratch_dir).collect()
    first = {big: 2, tricky: None, "y" * 100: 12}
    want = []
    for page_id, _, html in rows:
        refers = first.get(html) if first.get(html) != page_id else None
        data = (html or "").encode()
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers, b"" if refers else data))
    key = lambda r: repr(r)
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], bytes(r["payload"])) for r in got), key=key) == sorted(want, key=key)
    content = spark.read.format("binaryFile").load(scratch_dir).first()["content"]
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_no_pages(spark, scratch_dir):
    W.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir)
    assert W.read_archives(spark, scratch_dir).count() == 0
