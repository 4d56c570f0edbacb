"""Language model against counts in plain Python, its lists against sorted arrays, classifiers by held-out accuracy."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np

from plant_analytics.llm import language_model, quality_network, toxicity
from plant_analytics.llm.elias_fano import EliasFano, NgramTrie
from tests.llm.corpus import frame, lower, odd, prose, split


def test_elias_fano_finds_what_it_holds():
    random_ = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (5, 9), (3000, 4000), (3000, 2**62)):
        values = np.unique(random_.integers(0, top, n).astype(np.uint64))
        asked = np.concatenate([values, random_.integers(0, top, 500).astype(np.uint64), np.array([0, 2**63], np.uint64)])
        where = {int(v): k for k, v in enumerate(values)}
        assert EliasFano(values).find(asked).tolist() == [where.get(int(a), -1) for a in asked]


def test_trie_keeps_tiny_probabilities():
    wanted = np.array([0.5, 1e-6, 1e-12, 1e-30])
    trie = NgramTrie(np.array([1, 1, 2, 9], np.uint64), np.array([3, 4, 3, 9], np.uint64), wanted)
    places = trie.find(np.array([1, 1, 2, 9, 9], np.uint64), np.array([3, 4, 3, 9, 3], np.uint64))
    got = trie.probability(trie.levels[0].codes_at(places))
    assert got[4] == 0 and np.abs(np.log10(got[:4]) - np.log10(wanted)).max() <= 0.5 / 32 + 1e-9


def test_trie_finds_words_after_their_own_pair():
    rng = np.random.default_rng(3)
    triples = np.unique(rng.integers(0, 40, (5000, 3)), axis=0)
    pairs, above = np.unique(triples[:, :2], axis=0, return_inverse=True)
    trie = NgramTrie(pairs[:, 0].astype(np.uint64), pairs[:, 1].astype(np.uint64), np.full(len(pairs), 0.1))
    trie.grow(above.ravel(), triples[:, 2].astype(np.uint64), np.full(len(triples), 0.01))
    asked = rng.integers(0, 42, (5000, 3)).astype(np.uint64)
    place = {tuple(t): k for k, t in enumerate(triples.tolist())}
    found = trie.levels[1].find(trie.find(asked[:, 0], asked[:, 1]), asked[:, 2])
    assert found.tolist() == [place.get(tuple(t), -1) for t in asked.tolist()]


def test_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_ENTRIES", 150)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "The", "a", "of", f"w{rng.randint(0, 60)}"]) for _ in range(rng.randint(0, 40))) for _ in range(80)] + [None, ""]
    single, pairs, triples = Counter(), Counter(), Counter()
    for k, t in enumerate(texts):
        if zlib.crc32(str(k).encode()) % 7 != 2:
            words = ["<s>", *lower(t), "</s>"]
            single.update(words)
            pairs.update(zip(words, words[1:]))
            triples.update(zip(words, words[1:], words[2:]))
    n, v = sum(single.values()) - single["<s>"], len(single) - 1
    rows = language_model.score_texts(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    worst = 0.0
    for r in rows:
        words = [*lower(texts[r.doc_id]), "</s>"]
        alone = [(single[w] + 1) / (n + v + 1) for w in words]
        after = [(pairs[a, b] + 4 * p) / (single[a] + 4) for a, b, p in zip(["<s>", *words], words, alone)]
        after_two = after[:1] + [(triples[a, b, c] + 4 * p) / (pairs[a, b] + 4)
                                 for a, b, c, p in zip(["<s>", *words], words, words[1:], after[1:])]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(single[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(map(math.log10, alone)), rel_tol=1e-9)
        # Counts up to 13 are exact; larger ones are off by half a level and their rounding.
        worst = max(worst, abs(r.score - sum(map(math.log10, after_two))) / len(words))
    assert worst < 0.5 / 32
    assert language_model.score_texts(odd(spark)).count() == 7 and language_model.score_texts(odd(spark).limit(0)).count() == 0


def test_network_tells_junk(spark):
    texts = [prose(k, 50) if k % 2 else " ".join(w for w in split(prose(k, 9)) for _ in range(6)) for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(400)], "doc_id long, quality int, toxic int")
    rows = [r for r in quality_network.score_quality(frame(spark, texts), labels).collect() if r.held_out]
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in rows) >= 0.95 * len(rows)
    assert quality_network.score_quality(odd(spark), labels.limit(0)).where("score = 0.5").count() == 7


def test_network_reads_texts_to_the_end():
    network = quality_network.Network()
    text = (prose(1, 40_000) + " ##!!##!!##!!##!!##!!##!!##!!##!!##!!##!!##!!").encode()
    codes = quality_network.coded(text)
    assert np.allclose(network.pooled(codes), network.answers(network.windows(codes)).max(axis=0), atol=1e-4)


def test_tagger_finds_toxic_words(spark):
    """Insults made up for the test: two words, and a beginning with changing ends."""
    rng = random.Random(2)
    texts = []
    for k in range(600):
        words = split(prose(k, 60))
        if k % 3 == 0:
            words[rng.randrange(60)] = rng.choice(["zogwart,", "Blimfug", f"quorx{rng.choice(['en', 'ich', 'al', 'ur'])}"])
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(600)], "doc_id long, quality int, toxic int")
    rows = [r for r in toxicity.score_toxicity(frame(spark, texts), labels).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in rows) >= 0.97 * len(rows)
    marked = {texts[r.doc_id][s.start:s.stop][:5].lower() for r in rows if r.predicted for s in r.spans}
    assert {"zogwa", "blimf", "quorx"} <= marked
    assert toxicity.score_toxicity(odd(spark), labels.limit(0)).where("score = 0").count() == 7


def test_marginals_match_enumeration():
    random_ = np.random.default_rng(3)
    emission, moves = random_.normal(size=(5, 2)), random_.normal(size=(2, 2))
    chance, _ = toxicity.marginals(emission, moves)
    for chain in range(2):
        total, ones = 0.0, np.zeros(5)
        for tags in np.ndindex(*(2,) * 5):
            weight = math.exp(sum(e * t for e, t in zip(emission[:, chain], tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            ones += weight * np.array(tags)
        assert np.allclose(chance[:, chain], ones / total)
