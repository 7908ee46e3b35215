import gzip
import hashlib
import tempfile

from pyspark.sql import functions as F

from salescope.llm import web_archive as wa

PAGES = "page_id long, url string, html string, key string, digest int"
LONG = "<p>" + "é" * 600


def archive(spark, rows, folder=None):
    folder = folder or "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return wa.write_archive(spark.createDataFrame([(*r, "extra", 7) for r in rows], PAGES), folder)


def urls(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "url string")


def test_round_trip_of_odd_pages(spark):
    rows = [(1, "http://a.example/1", LONG), (5, "http://a.example/2", LONG), (3, None, LONG),
            (4, "no address", None), (6, "http://A.example", ""), (7, "https://b.a.example/x y\n", "short"),
            (8, "http://a.example/1", "short"), (9, "http://c.example/", "x" * 3_000_000),
            (10, "http://d.example/", "\x00\r\n\r\n WARC/1.1"), (10, "http://d.example/", "\x00\r\n\r\n WARC/1.1")]
    kept = archive(spark, rows)
    found = wa.read_records(wa.find_captures(kept, urls(spark, *[r[1] for r in rows]))).collect()
    assert len(found) == len(rows)
    expected = []
    for page, _, html in rows:
        other = page in (1, 3)
        data = (html or "").encode()
        expected.append((page, "revisit" if other else "response", 5 if other else None, len(data),
                         hashlib.sha1(data).hexdigest(), None if other else data))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
            None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])


def test_lookups_over_many_blocks_and_index_files(spark, monkeypatch):
    monkeypatch.setattr(wa, "BLOCK_ROWS", 3)
    monkeypatch.setattr(wa, "INDEX_ROWS", 40)
    monkeypatch.setattr(wa, "ARCHIVE_BYTES", 2000)
    rows = [(i, f"http://h{i % 7}.example/{i % 30}", str(i)) for i in range(100)]
    rows += [(i, "http://hot.example/", "same") for i in range(100, 160)]
    kept = archive(spark, rows)
    assert kept.index.count() > 2 and kept.captures.select("archive").distinct().count() > 3
    for asked in (["http://hot.example/#top", "http://hot.example/"], ["http://h3.example/3"], [],
                  ["http://none.example/", "http://a.example/", "http://zzz.example/"],
                  [r[1] for r in rows]):
        found = wa.read_records(wa.find_captures(kept, urls(spark, *asked)))
        wanted = {a.partition("#")[0] for a in asked}
        assert sorted(r.page_id for r in found.collect()) == [r[0] for r in rows if r[1] in wanted]


def test_archive_files_are_plain_warc(spark):
    kept = archive(spark, [(1, "http://a.example/", "one"), (2, "http://b.example/", "two")])
    for file in kept.captures.select("archive").distinct().collect():
        text = gzip.open(file.archive.removeprefix("file://")).read()
        assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"\r\n\r\n")


def test_no_pages(spark):
    kept = archive(spark, [])
    assert wa.read_records(wa.find_captures(kept, urls(spark, "http://a.example/", None))).count() == 0


def test_keys_keep_a_site_together(spark):
    rows = urls(spark, "http://WWW.Example.com/A?b#c", "https://example.com", None, "x")
    assert [r[0] for r in rows.select(wa.capture_key(F.col("url"))).collect()] == [
        "com,example,www)/A?b", "com,example)", ")", ")x"]
