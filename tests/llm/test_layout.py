"""Mixing, sharding, archives and the pipeline's stages on small and odd tables."""

from __future__ import annotations

import gzip
import uuid
import zlib

import pytest

import corpus_pipeline
from plant_analytics.llm import mixing, sharding, web_archive
from plant_analytics.llm.storage import read_table, shared_folder
from tests.llm.corpus import frame, odd, prose, split


def test_mixture_meets_its_limits(spark):
    docs = frame(spark, [prose(k, 30) for k in range(1200)], lambda k: "big" if k % 10 < 7 else f"s{k % 10}")
    rows = mixing.mixture(docs, entropy_share=1.0, max_passes=3.0, block_tokens=5000).collect()
    copies = {}
    for r in rows:
        copies.setdefault(r.doc_id, set()).add(r.copy)
    assert set(copies) == set(range(1200)) and all(c == set(range(len(c))) for c in copies.values())
    tokens = {}
    for r in rows:
        tokens[r.source] = tokens.get(r.source, 0) + r.tokens
    assert tokens["big"] == 840 * 30 and all(abs(n / (120 * 30) - 3) < 0.05 for s, n in tokens.items() if s != "big")
    places = {}
    for r in rows:
        places.setdefault(r.block, []).append(r.position)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(places) > 5
    small = mixing.mixture(docs, budget=9000).agg({"tokens": "sum"}).first()[0]
    assert abs(small - 9000) < 600


def test_exponent_meets_the_entropy(spark):
    import math
    totals = spark.createDataFrame([("a", 1000), ("b", 100), ("c", 10), ("d", 0)], "source string, tokens long")
    a = mixing.mixing_exponent(totals, 0.9, 1e9)
    w = [n**a for n in (1000, 100, 10)]
    assert abs(-sum(x / sum(w) * math.log(x / sum(w)) for x in w) / math.log(3) - 0.9) < 1e-3
    assert abs(mixing.mixing_exponent(totals, 1.0, 4.0) - (1 - math.log(4) / math.log(100))) < 1e-6


def test_mixing_odd_rows(spark):
    docs = odd(spark)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} == {tuple(r) for r in docs.collect()}
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = frame(spark, [prose(k, 5 + k % 50) for k in range(700)], lambda k: "hot" if k % 3 else f"s{k}")
    rows = sharding.kd_shards(docs, shards=7).collect()
    size, slots = {}, {}
    for r in rows:
        size[r.shard] = size.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 700 and sorted(size) == list(range(7))
    assert max(size.values()) - min(size.values()) < 4 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.kd_shards(odd(spark), shards=3).count() == 7 and sharding.kd_shards(odd(spark).limit(0)).count() == 0


def test_shards_follow_from_the_bytes(spark):
    docs = frame(spark, [prose(k, 50) for k in range(300)])
    assert {r.shard for r in corpus_pipeline.shard(spark, docs, "").collect()} == {0}
    total = docs.selectExpr(f"sum(octet_length(text) + {sharding.ROW_BYTES})").first()[0]
    assert sharding.kd_shards(docs, target_bytes=total // 6 + 1).select("shard").distinct().count() == 6


def test_sources_that_begin_alike_are_split(spark):
    docs = frame(spark, [prose(k, 30) for k in range(800)], lambda k: f"common-crawl-{k // 2 % 4}")
    rows = docs.join(sharding.kd_shards(docs, shards=8), "doc_id").select("shard", "source").distinct().count()
    assert rows <= 2 * 8 + 7  # two of the four sources in each shard, and the neighbours that share a cut


def test_blocks_of_the_shards_keep_the_mixture(spark):
    docs = frame(spark, [prose(k, 20) for k in range(3000)], lambda k: "ab"[k % 4 == 0])
    rows = sharding.shard_documents(docs, target_bytes=40_000, block_bytes=80_000)
    assert rows.columns == [*docs.columns, "shard", "slot", "block_"]
    found = rows.collect()
    assert sorted(tuple(r)[:len(docs.columns)] for r in found) == sorted(tuple(r) for r in docs.collect())
    blocks = {}
    for r in found:
        blocks.setdefault(r["block_"], []).append(r)
    assert len(blocks) >= 4 and len({r["shard"] for r in found}) >= 7
    for block in blocks.values():
        assert abs(sum(r["source"] == "b" for r in block) / len(block) - 0.25) < 0.03


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shards_hold_all_documents_in_equal_parts(spark, data_dir, folder):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in read_table(spark, f"{data_dir}/{folder}", "documents").collect()}
    rows = sharding.sharded_documents(spark, f"{data_dir}/{folder}").collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted((k, len(t) + 16, zlib.crc32(t)) for k, t in texts.items())
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
    assert set(shards) <= set(range(40))
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(r["size"] for r in shards.get(k, [])) for k in range(40)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_archives_round_trip(spark):
    pages = [(1, "http://b.example/x?q=1", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://a.example/", "WARC/1.1\r\n\r\nnöt\r\n\r\n"),
             (5, "http://[bad", ""), (6, "http://a.example/", "same")]
    folder = f"{shared_folder(spark)}/test-{uuid.uuid4().hex}"
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    runs = web_archive.index_runs(spark.read.format("binaryFile").load(folder))
    rows = web_archive.capture_histories(runs).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows} == {
        1: (4, "revisit", 6), 2: (4, "revisit", 6), 3: (0, "revisit", 5), 4: (20, "response", None), 5: (0, "response", None), 6: (4, "response", None)}
    order = [(r.url_key, r.captured_at) for r in rows]
    assert order == sorted(order) and [r.page_id for r in rows if r.url_key == "example,a)/"] == [2, 4, 6]


def test_archives_are_packed(spark):
    pages = [(k, f"http://a.example/{k}", f"<p>{prose(k, 300)}</p>") for k in range(200)]
    folder = f"{shared_folder(spark)}/test-{uuid.uuid4().hex}"
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    packed = spark.read.format("binaryFile").load(folder).select("path", "content")
    files = packed.collect()
    assert sum(len(f.content) for f in files) < 0.7 * sum(len(html) for _, _, html in pages)
    plain = spark.createDataFrame([(f.path, gzip.decompress(f.content)) for f in files], packed.schema)
    entries = web_archive.index_runs(packed).collect()
    assert sorted(entries) == sorted(web_archive.index_runs(plain).collect()) and len(entries) == len(pages)
    whole = {f.path: f.content for f in plain.collect()}
    assert all(whole[e.archive][e.offset:].startswith(b"WARC/1.1\r\n") for e in entries)


def test_loser_tree_merges_any_number_of_runs():
    for count in (1, 2, 3, 5, 8):
        runs = [sorted((0,) * 5 + (f"k{(7 * k + r) % 11}", "", "", k) for k in range(r * 2)) for r in range(count)]
        for run in runs:
            run.sort(key=lambda e: e[5:9])
        got = [e[5:9] for e in web_archive.merged(runs)]
        assert got == sorted(e[5:9] for run in runs for e in run)


def test_pipeline_keeps_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert corpus_pipeline.run(spark, folder).count() == docs.count() > 0
    assert len(split("a b")) == 2


def test_archives_take_any_id(spark):
    ids = [2**63 - 1, 2**63 - 2, 10**13, 253 * 10**9, 7, 0, -5, -(2**62), None]
    folder = f"{shared_folder(spark)}/test-{uuid.uuid4().hex}"
    pages = spark.createDataFrame([(k, "http://a.example/", f"page {k}") for k in ids], "page_id long, url string, html string")
    web_archive.write_archives(pages.repartition(4), folder)
    rows = web_archive.capture_histories(web_archive.index_runs(spark.read.format("binaryFile").load(folder))).collect()
    assert [r.page_id for r in rows if r.page_id is not None] == sorted(k for k in ids if k is not None) and len(rows) == len(ids)
