"""Archives written and read back, with headers hidden in made-up payloads."""

from __future__ import annotations

import base64
import hashlib

from trailwin.llm.warc import read_warc, write_warc


def test_round_trip(spark, scratch):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = [None, "", "é\n\r\n", inner, "x" + inner * 3, "x" + inner * 3, "WARC/1.1\r\n", "a" * 300_000, "same", "same", "same", "\r\n\r\n"]
    rows = [(i, f"http://x/{i}\r\nWARC-Type: odd" if i % 2 else None, p, "extra") for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    write_warc(pages, f"{scratch}/a")
    got = {int(r.record_id[10:-1]): r for r in read_warc(spark, f"{scratch}/a").collect()}
    assert len(got) == len(rows)
    for i, _, payload, _ in rows:
        data = (payload or "").encode()
        first = next(k for k, p in enumerate(payloads) if (p or "") == (payload or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind, refers = ("response", None) if first == i else ("revisit", f"<urn:page:{first}>")
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == (len(data), digest, kind, refers)
        assert got[i].payload == (data if first == i else None)
    write_warc(pages.limit(0), f"{scratch}/b")
    assert read_warc(spark, f"{scratch}/b").collect() == []
