"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Documents carry labels, words do not. So words are labelled first: a word, or
the beginning of one, counts as toxic if it stands in so many toxic and so few
clean documents that chance is no explanation. The random field then learns to
tag words from their features (the word, its beginning and its end) and from
the tag before, so it also finds forms that the labelling did not see.

Forward and backward passes give each word's chance of being toxic. A document
is scored by its most toxic word and by how much toxicity there is in all,
weighed by a logistic regression on the labelled documents. Words with a chance
of at least one half form the reported spans.

A chain runs over 64 words at most, so that all chains of a batch are computed
side by side. Fitting uses a bounded sample of labelled documents; Spark scores
all documents, whole.

Edge cases: NULL and empty texts have no words and get the score of no
toxicity. Without labelled documents of both kinds every score is 0. Repeated
rows get equal scores. Columns other than ``doc_id`` and ``text`` are never
seen by the model.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.llm.samples import held_out, labelled_texts
from plant_analytics.llm.storage import read_table
from plant_analytics.llm.words import slices, words_of

CHAIN = 64
BUCKETS = 1 << 16
_EDGES = ".,;:!?\"'()[]{}<>*#%&$|-_/"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def pieces(word: str) -> tuple[str, ...]:
    """The word without punctuation, and its beginnings of four and five characters if it is longer."""
    plain = word.strip(_EDGES)
    return (f"w{plain}", *(f"b{plain[:k]}" for k in (4, 5) if len(plain) > k)) if plain else ()


def features(word: str) -> list[int]:
    """Hashed features of a word: its pieces and its end. Feature 0 is always there."""
    named = (*pieces(word), f"e{word.strip(_EDGES)[-3:]}")
    return [0, *(1 + xxhash.xxh32_intdigest(n) % (BUCKETS - 1) for n in named)]


def telling_pieces(texts: list[tuple[set[str], int]], chance: float = 1e-6) -> set[str]:
    """Pieces that toxic documents have far more often than chance allows, and clean ones hardly ever."""
    counts = {0: Counter(), 1: Counter()}
    for words, y in texts:
        counts[y].update({p for w in words for p in pieces(w)})
    share = sum(y for _, y in texts) / len(texts)
    found = set()
    for piece, toxic in counts[1].items():
        n = toxic + counts[0][piece]
        if toxic >= 3 and toxic >= 0.9 * n and sum(comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(toxic, n + 1)) < chance:
            found.add(piece)
    return found


class Chains:
    """Texts' words laid out in rows of ``CHAIN``; every text starts a new row."""

    def __init__(self, lengths: np.ndarray):
        rows = -(-lengths // CHAIN)
        first = np.cumsum(rows) - rows
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.rows, self.place = int(rows.sum()), np.repeat(first * CHAIN, lengths) + within

    def laid(self, values: np.ndarray, empty: float) -> np.ndarray:
        """The values by step and chain."""
        out = np.full(self.rows * CHAIN, empty)
        out[self.place] = values
        return np.ascontiguousarray(out.reshape(self.rows, CHAIN).T)

    def back(self, values: np.ndarray) -> np.ndarray:
        return values.T.reshape(-1)[self.place]


def marginals(emission: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of tag 1 at each step of each chain, and the expected number of moves between tags.

    ``emission`` has the log odds of tag 1 by step and chain; ``moves`` the log weights from tag to tag.
    """
    steps, chains = emission.shape
    seen = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))])
    weight = np.exp(moves)
    forward, backward = np.empty((steps, 2, chains)), np.ones((steps, 2, chains))
    state = seen[:, 0]
    for t in range(steps):
        if t:
            state = (weight.T @ forward[t - 1]) * seen[:, t]
        forward[t] = state / state.sum(axis=0)
    for t in range(steps - 2, -1, -1):
        state = weight @ (seen[:, t + 1] * backward[t + 1])
        backward[t] = state / state.sum(axis=0)
    both = forward * backward
    chance = both[:, 1] / both.sum(axis=1)
    pair = forward[:-1, :, None] * weight[None, :, :, None] * (np.moveaxis(seen, 0, 1)[1:] * backward[1:])[:, None]
    return chance, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=(0, 3))


class Tagger:
    def __init__(self):
        self.weights = np.zeros(BUCKETS)
        self.weights[0] = -4.0
        self.moves = np.zeros((2, 2))
        self.scale = np.zeros(3)

    def emissions(self, words: list[str]) -> np.ndarray:
        return np.array([self.weights[features(w)].sum() for w in words])

    def fit(self, texts: list[tuple[str, int]], rounds: int = 30) -> None:
        """Gradient ascent on the likelihood of the words' tags, and then the regression on document labels."""
        tokens, starts = words_of(pa.array([t for t, _ in texts]))
        coded = tokens.dictionary_encode()
        names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        telling = telling_pieces([({names[c] for c in codes[a:b]}, y) for (_, y), a, b in zip(texts, starts, starts[1:])])
        tags = np.array([any(p in telling for p in pieces(w)) for w in names], float)[codes]
        lists = [features(w) for w in names]
        owner = np.repeat(np.arange(len(names)), [len(x) for x in lists])
        flat = np.concatenate([np.array(x) for x in lists])
        chains = Chains(np.diff(starts))
        wanted = chains.laid(tags, 0.0)
        # Chains without a toxic word are alike; one in eight of them suffices, weighed accordingly.
        some = (wanted.max(axis=0) > 0) | (np.arange(chains.rows) % 8 == 0)
        weigh = np.where(wanted.max(axis=0) > 0, 1.0, 8.0)[some]
        real, code = chains.laid(np.ones(len(codes)), 0.0)[:, some], chains.laid(codes, 0)[:, some].astype(int)
        wanted = wanted[:, some]
        seen_moves = np.array([[((wanted[:-1] == a) & (wanted[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
        squares, move_squares = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(rounds):
            word = np.bincount(owner, self.weights[flat], len(names))
            chance, moves = marginals(np.where(real > 0, word[code], -30.0), self.moves)
            miss = np.bincount(code.ravel(), ((wanted - chance) * real * weigh).ravel(), len(names))
            slope = np.bincount(flat, miss[owner], BUCKETS) - 1e-2 * self.weights
            squares += slope * slope
            self.weights += 0.5 * slope / np.sqrt(squares)
            slope = seen_moves - moves - 1e-2 * self.moves
            move_squares += slope * slope
            self.moves += 0.1 * slope / np.sqrt(move_squares)
        chance = self.chances(names, codes, chains)
        x, y = self.evidence(chance, starts), np.array([y for _, y in texts], float)
        for _ in range(30):  # Newton steps, held back by a small ridge
            p = 1 / (1 + np.exp(-np.clip(x @ self.scale, -30, 30)))
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            self.scale += np.linalg.solve(bend, x.T @ (y - p) - 0.1 * self.scale)

    def chances(self, names: list[str], codes: np.ndarray, chains: Chains) -> np.ndarray:
        if not len(codes):
            return np.zeros(0)
        return chains.back(marginals(chains.laid(self.emissions(names)[codes], -30.0), self.moves)[0])

    @staticmethod
    def evidence(chance: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Per text: 1, the highest chance, and the logarithm of the toxicity above a floor that many clean words cannot reach."""
        out = np.zeros((len(starts) - 1, 3))
        out[:, 0] = 1
        full = np.flatnonzero(np.diff(starts))
        if len(full):
            out[full, 1] = np.maximum.reduceat(chance, starts[full])
            out[full, 2] = np.log1p(np.add.reduceat(np.where(chance > 0.2, chance, 0.0), starts[full]))
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's score and the offsets, in code points, of its toxic words."""
        tokens, starts = words_of(texts)
        coded = tokens.dictionary_encode()
        chance = self.chances(coded.dictionary.to_pylist(), coded.indices.to_numpy(), Chains(np.diff(starts)))
        scores = 1 / (1 + np.exp(-np.clip(self.evidence(chance, starts) @ self.scale, -30, 30)))
        spans: list[list[dict]] = [[] for _ in range(len(starts) - 1)]
        toxic = np.flatnonzero(chance >= 0.5)
        owner = np.searchsorted(starts, toxic, side="right") - 1
        for k in np.unique(owner):
            places = [m.span() for m in _WORD.finditer(texts[int(k)].as_py())]
            spans[k] = [{"start": places[i][0], "stop": places[i][1]} for i in toxic[owner == k] - starts[k]]
        return scores, spans


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic: int = 500, clean: int = 1000, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (the chance of being toxic), ``predicted`` and the toxic ``spans``.

    The tagger learns from at most ``toxic`` and ``clean`` documents of the two labels.
    """
    sample = labelled_texts(docs, labels, "toxic", {1: toxic, 0: clean})
    tagger = None
    if len({y for _, y in sample}) == 2:
        tagger = Tagger()
        tagger.fit(sample)
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, spans = tagger.score(batch.column("text")) if tagger else (np.zeros(batch.num_rows), [[]] * batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64()), pa.array(spans, span)],
                                             ["doc_id", "held_out", "score", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                       F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(apply, "doc_id long, held_out boolean, score double, spans array<struct<start:int,stop:int>>")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and the toxic spans of every document."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
