import base64
import hashlib
from collections import Counter

from horae.llm.archives import read_archives, resolved_heads, write_archives


def expected(rows, least):
    groups, found = {}, Counter()
    for page, _, html in rows:
        groups.setdefault((html or "").encode(), []).append(page)
    for payload, pages in groups.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        pages = sorted(pages, key=lambda x: (x is None, x or 0))
        for i, page in enumerate(pages):
            first = i == 0 or len(payload) < least
            found[page, len(payload), digest, "response" if first else "revisit", None if first else pages[0]] += 1
    return found


def test_round_trip(spark, scratch, odd_dir):
    # Made-up pages, among them one that looks like a record.
    rows = [(3, "http://a", "x"), (1, "http://b\r\nX: y", "x"), (1, None, "x"), (1, None, "x"), (2, "c", None), (4, "c", ""), (None, "d", "é\r\n\r\nWARC/1.1\r\n"), (None, "d", "é\r\n\r\nWARC/1.1\r\n"), (5, "e", "\r\n")]
    odd = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()]
    for name, pages, least in (("a", rows, 0), ("b", rows, 2), ("c", odd, 0), ("d", [], 0)):
        write_archives(spark.createDataFrame([(*r, 1) for r in pages], "page_id long, url string, html string, digest int"), f"{scratch}/{name}", least)
        records = read_archives(spark, f"{scratch}/{name}")
        found = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in resolved_heads(records).collect())
        assert found == expected(pages, least)
        stored = {bytes(r.payload) for r in records.where("record_type = 'response'").collect()}
        assert stored == {(html or "").encode() for _, _, html in pages}
