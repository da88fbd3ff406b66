"""Archives, neighbours, repeated passages and text scores against plain versions. All contents are made up."""

import gzip
import math
import os
import random
import zlib

import numpy as np

from convene.llm import archives, neighbours, suffixes

R = random.Random(4)


def test_pages_survive_their_archives(spark, scratch):
    html = ["<p>one</p>", "<p>zwei ü</p>", "", None, "<p>one</p>", "<p>\r\n\r\nWARC/1.1</p>"]
    rows = [(i, f"http://example.org/{i}\r\nX: y" if i % 2 else None, h) for i, h in enumerate(html * 3)] + [(17, "u", html[5])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    done = archives.normalise(archives.revisits(archives.write_crawl(pages, scratch)), scratch)
    found = archives.read_archives(done, scratch).collect()
    assert len(found) == len(rows)
    largest = {(h or "").encode(): max(i for i, _, g in rows if (g or "") == (h or "")) for h in html}
    for r in found:
        payload = (rows[int(r.page)][2] or "").encode()
        assert r.payload_bytes == len(payload) and r.payload_digest == archives.payload_digest(payload)
        if r.record_type == "response":
            assert int(r.page) == largest[payload] and bytes(r.payload) == payload
        else:
            assert int(r.refers_to) == largest[payload]
    assert sum(r.record_type == "response" for r in found) == len(largest)
    name = next(f for f in os.listdir(scratch) if f.startswith("records") and f.endswith(".gz"))
    with gzip.open(f"{scratch}/{name}") as f:
        assert f.read(5) == b"WARC/"


def test_trees_find_the_nearest():
    points = np.round(np.random.default_rng(1).normal(size=(900, 5)), 1)
    points[100:300] = points[100]
    ids = np.random.default_rng(2).permutation(900)
    found, d = neighbours.VantageTree(ids, points).nearest(ids[:50], points[:50], 10)
    for q in range(50):
        gap = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        gap[q] = np.inf
        assert found[q].tolist() == ids[np.lexsort((ids, gap))[:10]].tolist()
    rough, _ = neighbours.VantageTree(ids, points).nearest(ids[:50], points[:50], 10, factor=1.2)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(rough.tolist(), found.tolist(), strict=True)]) > 0.9


def test_shards_together_find_the_nearest(spark):
    points = np.round(np.random.default_rng(6).normal(size=(700, 4)), 1)
    points[50:250] = points[50]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 7 = 0"), shard_rows=90).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {(r.query_id, r.rank): r.vec_id for r in found}
    assert len(got) == len(found) == 1000
    for q in range(0, 700, 7):
        gap = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        gap[q] = np.inf
        assert [got[q, rank] for rank in range(1, 11)] == np.lexsort((np.arange(700), gap))[:10].tolist()


def test_addresses_name_their_file_system(spark):
    assert archives.full_address(spark, "/shared/x") == "file:///shared/x"
    assert archives.full_address(spark, "hdfs://names:9000/x") == "hdfs://names:9000/x"


def plain_removal(docs, length=100):
    seen, out = {}, {}
    for doc, text in sorted(docs):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if seen.setdefault(raw[i:i + length], (doc, i)) != (doc, i):
                gone[i:i + length] = b"\1" * length
        out[doc] = len(raw), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(raw, gone, strict=True) if not g)
    return out


def test_repeated_passages_go(spark):
    def passage(n):
        return "".join(R.choices("abcdé fg", k=n))

    shared = [passage(R.randint(60, 400)) for _ in range(6)]
    docs = [(i, "".join(R.choice([passage(R.randint(0, 150)), R.choice(shared), R.choice(shared)[R.randint(0, 50):], "xy" * R.randint(0, 90)])
                        for _ in range(R.randint(0, 6)))) for i in range(80)] + [(102, "z" * 900)]
    found = suffixes.deduplicated(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {r.id: (r.n_bytes, r.n_spans, bytes(r.kept)) for r in found} == plain_removal(docs)


def test_suffixes_are_in_order():
    for _ in range(60):
        text, length = bytes(R.choices(b"ab", k=R.randint(120, 300))), R.choice((32, 40, 100))
        starts = np.arange(len(text) - length + 1)
        group = np.array([R.randint(0, 1) for _ in starts])
        rank = suffixes.equal_suffixes(np.frombuffer(text, np.uint8), starts, group, length)
        order = sorted(((group[i], text[i:i + length]), rank[i]) for i in starts)
        assert all((a == b) == (x == y) and x <= y for (a, x), (b, y) in zip(order, order[1:], strict=False))
