"""Clusters and resampling against plain Python, language identification by held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from plant_analytics.llm import importance, language_id, vector_clusters
from plant_analytics.llm.storage import read_table
from tests.llm.corpus import SCHEMA, frame, odd

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_clusters(rows: list, dimensions: int, clusters: int, rounds: int) -> list[tuple]:
    """(id, cluster, distance, inertia of the cluster, inertia, digest) of each complete vector, on Python integers."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in whole]
        for k in range(len(centroids)):
            mine = [v for (_, v), o in zip(whole, own) if o == k]
            if mine:
                centroids[k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [(i, *nearest(v)[::-1]) for i, v in whole]
    sizes = Counter()
    for _, k, d in found:
        sizes[k] += d
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, sizes[k], sum(sizes.values()), names[k]) for i, k, d in found)


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(2)
    rows = [(k, [rng.gauss(k % 4, 0.4) for _ in range(7)]) for k in range(150)]
    rows += [(3, rows[3][1]), (900, None), (901, []), (902, [1.0] * 6), (903, [None] + [1.0] * 6), (904, [math.nan] + [1.0] * 6),
             (905, [math.inf] + [1.0] * 6), (906, [0.0] * 7), (907, [0.0] * 7)]
    table = spark.createDataFrame([(i, v, 5) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(3)
    exact = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    for width, clusters in ((3, 5), (7, 1), (2, 400)):
        got = vector_clusters.cluster_vectors(table, dimensions=7, clusters=clusters, width=width)
        assert sorted(map(tuple, got.collect())) == plain_clusters(exact, 7, clusters, 3)
    assert vector_clusters.cluster_vectors(table.limit(0), dimensions=7).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_match_plain_rounds(spark, data_dir, folder):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, f"{data_dir}/{folder}", "embeddings").collect()]
    assert sorted(map(tuple, vector_clusters.clustered_embeddings(spark, f"{data_dir}/{folder}").collect())) == plain_clusters(rows, 64, 16, 3)


def plain_resample(docs: list, target: list, longest: int, buckets: int, percent: int) -> list[tuple]:
    def grams(text):
        found = _WORD.findall((text or "").translate(_LOWER))
        return len(found), [zlib.crc32(" ".join(found[k:k + n]).encode()) % buckets for n in range(1, longest + 1) for k in range(len(found) - n + 1)]

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(grams(text)[1])
    for text in target:
        wanted.update(grams(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        words, found = grams(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    long_enough = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(long_enough[:len(long_enough) * percent // 100], 1):
        row[4] = place
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_plain_counts(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "WINDOW", 50)
    rng = random.Random(8)
    bag = ["The", "the", "Été", "été", "a1", "x-y", "mañana", "___", "Ünder", "日本", "z" * 70]
    texts = [" ".join(rng.choice(bag) for _ in range(rng.randint(0, 60))) for _ in range(120)] + [None, "", "...", "ab", "cd"]
    target = ["the été of a1", None, "mañana, mañana the"]
    docs = frame(spark, texts).union(frame(spark, texts[:4]))
    got = importance.resample(docs, frame(spark, target), percent=30, longest=longest, buckets=97)
    want = plain_resample([*enumerate(texts), *enumerate(texts[:4])], target, longest, 97, 30)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    rows = [(r["doc_id"], r["text"]) for r in odd(spark).collect()]
    got = importance.resample(odd(spark), docs.limit(0), percent=100, buckets=97)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_resample(rows, [], 1, 97, 100)
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_table_keeps_different_grams_apart(monkeypatch):
    # With one hash for all n-grams, only their bytes tell them apart.
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda gram: 5)
    grams = [b"%d" % (k % 37) for k in range(200)]
    table = importance.GramTable(grams, 1000)
    assert [grams[k] for k in table.holder[table.slots]] == grams
    assert sorted(table.count[table.count > 0]) == sorted(Counter(grams).values())


def test_documents_match_plain_counts(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, folder, "documents").collect()]
    target = [r["text"] for r in read_table(spark, folder, "benchmark").collect()]
    assert sorted(map(tuple, importance.resampled_documents(spark, folder).collect()), key=repr) == plain_resample(docs, target, 1, 10_000, 10)


def test_languages_are_recognised(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    known = {r["doc_id"]: r["lang"] for r in read_table(spark, folder, "documents").where("lang is not null").collect()}
    rows = [r for r in language_id.languages_of_documents(spark, folder).collect() if r["held_out"] and r["doc_id"] in known]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 and 0 <= r["score"] <= 1 for r in rows)
    for name in set(known.values()):
        right = [r["lang_pred"] == name for r in rows if known[r["doc_id"]] == name]
        assert sum(right) >= 0.95 * len(right)


def test_language_of_odd_texts(spark):
    texts = ["12 + 3 = 15 !", "", None, "schön", " ".join(["dem"] * 90_000)]
    learn = [(k, t, lang, None, None, None, None, None) for k, (t, lang) in enumerate(
        [("der die das und nicht schön", "de"), ("the and of is not nice", "en"), ("le la les et pas beau", "fr")] * 30 + [("??", "xx"), (None, "yy"), ("the", None)])]
    got = {r["doc_id"]: r for r in language_id.identify_languages(frame(spark, texts), spark.createDataFrame(learn, SCHEMA)).collect()}
    assert [got[k]["lang_pred"] for k in range(5)] == ["und", "und", "und", "de", "de"]
    one = language_id.identify_languages(odd(spark), spark.createDataFrame(learn[:1], SCHEMA)).collect()
    assert sorted((r["lang_pred"], r["score"]) for r in one) == [("de", 1.0)] * 4 + [("und", 0.0)] * 3
    none = language_id.identify_languages(odd(spark), odd(spark).limit(0))
    assert none.count() == none.where("lang_pred = 'und' and score = 0").count() == 7
    assert language_id.identify_languages(odd(spark).limit(0), odd(spark)).count() == 0


def test_chunks_of_long_texts_lose_no_gram(monkeypatch):
    text = "Où est-ce que les élèves étudient? ".encode() * 40
    whole = np.sort(np.concatenate(list(language_id.hashed_grams(text))))
    monkeypatch.setattr(language_id, "CHUNK", 61)
    assert np.array_equal(np.sort(np.concatenate(list(language_id.hashed_grams(text)))), whole)


def test_codewords_correct_errors():
    for languages, wrong in ((4, 1), (5, 3), (40, 3)):
        codes = language_id.codewords(languages)
        apart = (codes.shape[1] - codes @ codes.T) / 2 + np.eye(languages) * codes.shape[1]
        assert apart.min() >= 2 * wrong + 1
