"""ARC to WARC on a small archive made up for the test."""

from pyspark.sql import functions as F

from ledgerlens.llm import web_archives


def arc(*records):
    block = b"1 0 example\nURL IP-address Archive-date Content-type Archive-length\n"
    out = [b"filedesc://x.arc 0.0.0.0 19960101000000 text/plain %d\n" % len(block), block, b"\n"]
    for url, date, body in records:
        out += [f"{url} 192.0.2.1 {date} text/html {len(body)}\n".encode(), body, b"\n"]
    return b"".join(out)


def test_latest_payload_is_kept_by_time_or_by_a_given_order(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_RECORDS", 1)
    page = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi"
    content = arc(("http://a/", "20010101000000", page), ("http://b/", "20020101000000", page), ("http://c/", "20000101000000", b"other"))
    archives = spark.createDataFrame([(content,)], "content binary")
    for order, kept in ((None, "http://b/"), (-F.unix_timestamp(F.to_timestamp("captured")), "http://a/")):
        found = {r.uri: r for r in web_archives.convert_archives(archives, order).collect()}
        assert {u for u, r in found.items() if r.type == "revisit"} == {"http://a/", "http://b/"} - {kept}
        assert all(r.refers_to == found[kept].record_id for r in found.values() if r.type == "revisit")
        assert {r.payload_bytes for r in found.values()} == {2, 5}
