"""WARC archives: exact round trip, any cut between splits, revisits, files that other tools read."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

from forgewatch.llm import warc


def test_round_trip_with_any_split(spark, workdir):
    rows = [(i, f"https://a.example/{i}", f"<p>é{i % 40}</p>" * (i % 9)) for i in range(400)] + [
        (1000, None, None), (None, "u\r\nv", "lone"), (1001, "x", "<b>" * 6_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest")
    warc.write_warc(pages.repartition(3), f"{workdir}/warc")
    payloads = {}
    for page_id, _, html in rows:
        payloads.setdefault((html or "").encode(), []).append(page_id if page_id is not None else -1)
    want = sorted((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                   "response" if i == max(ids) else "revisit", None if i == max(ids) else max(ids))
                  for p, ids in payloads.items() for i in ids)
    for split in (997, 1 << 20):
        got = warc.read_warc(spark, f"{workdir}/warc", split_bytes=split).drop("archive", "offset").collect()
        assert sorted((-1 if r.page_id is None else r.page_id, r.payload_bytes, r.payload_digest, r.record_type,
                       r.refers_to) for r in got) == want
        assert all(bytes(r.payload) in payloads for r in got if r.record_type == "response")


def test_archives_are_plain_gzip(spark, workdir):
    pages = spark.createDataFrame([(1, "u", "one"), (2, "u", "two")], "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), f"{workdir}/warc", date="2026-01-01T00:00:00Z")
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{workdir}/warc/part-*"))
    assert text.count(b"WARC/1.1\r\n") == 2 and text.endswith(b"two\r\n\r\n")


def test_bytes_that_look_like_members_are_passed_over(workdir):
    record = warc._gzip(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n")
    data = warc.MAGIC + b"noise" + warc._gzip(b"other") + record + warc.MAGIC + record
    with open(f"{workdir}/a", "wb") as f:
        f.write(data)
    for cut in range(len(data)):
        with open(f"{workdir}/a", "rb") as f:
            found = [at for a, b in ((0, cut), (cut, len(data))) for at, _ in warc._members(f, len(data), a, b)]
        assert found == [len(data) - 2 * len(record) - 3, len(data) - len(record)]


def test_short_payloads_stay_responses_and_empty_tables(spark, workdir):
    schema = "page_id long, url string, html string"
    warc.write_warc(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], schema),
                    f"{workdir}/a", min_revisit_bytes=3)
    got = {r.page_id: r.refers_to for r in warc.read_warc(spark, f"{workdir}/a").collect()}
    assert got == {1: None, 2: None, 3: 4, 4: None}
    spark.createDataFrame([], schema).write.parquet(f"{workdir}/pages.parquet")
    assert warc.archived_pages(spark, workdir).count() == 0
