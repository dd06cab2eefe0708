import time

from baobab.llm.web_archive import RECORD, _language, _title, derive_records, digest, plain_text, read_archive, write_archive

# A made-up page for the test.
PAGE = '<html lang="fr"><head><title>A &amp; B</title><style>p{}</style></head><body><!-- x --><p>One <b>two</b></p><script>var a="</p>";</script><div>3 &lt; 4<br>five</div></body></html>'


def response(record_id, page, content_type="text/html; charset=utf-8", status="200 OK", **more):
    headers = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Target-URI": "http://made.example/", "WARC-Date": "2025-01-01T00:00:00Z"} | more
    return headers, f"HTTP/1.1 {status}\r\nContent-Type: {content_type}\r\nX-Own: kept\r\n\r\n".encode() + page


def test_plain_text():
    assert plain_text(PAGE) == "One two\n3 < 4\nfive"
    assert plain_text("") == "" and plain_text("no tags, a < b") == "no tags, a < b"


def test_records_are_linked_and_keep_headers_and_digests(spark):
    rows = [
        response("<urn:1>", PAGE.encode(), **{"WARC-Payload-Digest": "sha1:GIVEN"}),
        response("<urn:2>", "é".encode("latin-1"), "text/html; charset=latin-1"),
        response("<urn:3>", b"%PDF", "application/pdf"),
        response("<urn:4>", b"gone", status="404 Not Found"),
        ({"WARC-Type": "request", "WARC-Record-ID": "<urn:5>"}, b"GET /"),
        ({"WARC-Type": "response"}, None),
        (None, None),
    ]
    records = spark.createDataFrame(rows, RECORD)
    found = derive_records(records).collect()
    text = {r["refers_to"]: bytes(r["block"]).decode() for r in found if r["warc_type"] == "conversion"}
    about = {r["refers_to"]: bytes(r["block"]).decode() for r in found if r["warc_type"] == "metadata"}
    assert text == {"<urn:1>": "One two\n3 < 4\nfive", "<urn:2>": "é"}
    assert set(about) == {"<urn:1>", "<urn:2>", "<urn:3>", "<urn:4>", ""}
    assert all(line in about["<urn:1>"].split("\r\n") for line in ("title: A & B", "language: fr", "sourcePayloadDigest: sha1:GIVEN", "http-x-own: kept"))
    for r in found:
        assert r["headers"]["WARC-Block-Digest"] == digest(bytes(r["block"])) and int(r["headers"]["Content-Length"]) == len(r["block"])
        assert r["headers"]["WARC-Refers-To"] == r["refers_to"]
    assert {r["record_id"] for r in derive_records(records).collect()} == {r["record_id"] for r in found} and len({r["record_id"] for r in found}) == len(found)


def test_archives_are_written_and_read_again(spark, tmp_path):
    records = derive_records(spark.createDataFrame([response(f"<urn:{i}>", PAGE.encode() + b"\r\n\r\nmore" * i) for i in range(20)], RECORD))
    write_archive(records, str(tmp_path / "archive"))
    key = lambda r: (r["headers"]["WARC-Record-ID"], dict(r["headers"]), bytes(r["block"]))
    assert sorted(map(key, read_archive(spark, str(tmp_path / "archive")).collect()), key=str) == sorted(map(key, records.collect()), key=str)


def test_empty_table(spark):
    assert derive_records(spark.createDataFrame([], RECORD)).collect() == []


def test_parts_without_an_end_stay_and_take_no_time():
    assert plain_text("a<!-- b --> c<script>d</SCRIPT >e <!-- f <style>g</style> h") == "a c e <!-- f h"
    started = time.monotonic()
    for part in ("<!-- ", "<script> ", "<a ", "<title> ", "<html ", "<div "):
        page = part * (1_000_000 // len(part))
        assert plain_text(page) is not None and _title(page) == "" and _language(page) == ""
    assert time.monotonic() - started < 30
