"""A byte-level convolutional network that scores the quality of whole texts.

A text is read as UTF-8 bytes, each with a mark whether the eight bytes there
also stand shortly before, as they do in stuttering text. Learned filters run
over overlapping windows of 32 bytes. Each filter's strongest answer in the
text is kept, and these are combined into one probability. Long texts are read
in chunks that overlap by a window, so no part is skipped and memory stays
bounded.

The network is fitted in numpy on a bounded sample of labelled documents and
then applied by Spark to all of them.

Edge cases: NULL and empty texts are read as a single empty window and get the
score of that. Without labelled documents of both kinds every score is 0.5.
Repeated rows get equal scores. Columns other than ``doc_id`` and ``text`` are
never seen by the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.llm.samples import held_out, labelled_texts
from plant_analytics.llm.storage import read_table

WIDTH, STRIDE, CHUNK = 32, 16, 65_536
LAGS = range(2, 41)


def coded(text: bytes) -> np.ndarray:
    """The bytes as numbers below 256, plus 256 where a short repetition goes on. Padded to whole windows."""
    size = max(WIDTH, WIDTH + -(-(len(text) - WIDTH) // STRIDE) * STRIDE)
    raw = np.frombuffer(text.ljust(size, b"\0"), np.uint8)
    grams = np.ascontiguousarray(sliding_window_view(raw, 8)).view(np.uint64).ravel()
    again = np.zeros(len(raw), bool)
    for lag in LAGS:
        if lag < len(grams):
            again[lag:len(grams)] |= grams[lag:] == grams[:-lag]
    again[len(text):] = False
    return raw.astype(np.int16) + again * np.int16(256)


class Network:
    def __init__(self, filters: int = 16, depth: int = 6, seed: int = 5):
        random = np.random.default_rng(seed)
        self.bytes = random.normal(0, 0.3, (512, depth)).astype(np.float32)
        self.filters = random.normal(0, 1 / np.sqrt(WIDTH * depth), (WIDTH * depth, filters)).astype(np.float32)
        self.levels = np.zeros(filters, np.float32)
        self.weights = random.normal(0, 0.3, filters).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def windows(self, codes: np.ndarray) -> np.ndarray:
        return sliding_window_view(codes, WIDTH)[::STRIDE]

    def answers(self, windows: np.ndarray) -> np.ndarray:
        return self.bytes[windows].reshape(len(windows), -1) @ self.filters + self.levels

    def pooled(self, codes: np.ndarray) -> np.ndarray:
        """Each filter's strongest answer, by chunks of the text that overlap by what a window needs."""
        step = CHUNK // STRIDE * STRIDE
        parts = [self.answers(self.windows(codes[k:k + step + WIDTH - STRIDE])).max(axis=0)
                 for k in range(0, len(codes) - WIDTH + 1, step)]
        return np.maximum.reduce(parts)

    def score(self, text: bytes) -> float:
        z = np.tanh(self.pooled(coded(text))) @ self.weights + self.offset[0]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def fit(self, texts: list[tuple[bytes, int]], epochs: int = 5, batch: int = 16, rate: float = 0.01) -> None:
        """Adam on the cross-entropy. Only the window that a filter answered to most takes part in its gradient."""
        random = np.random.default_rng(3)
        data = [(self.windows(coded(t)), y) for t, y in texts]
        share = np.mean([y for _, y in data])
        parameters = [self.bytes, self.filters, self.levels, self.weights, self.offset]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        for epoch in range(epochs):
            order = random.permutation(len(data))
            for k in range(0, len(order), batch):
                grads = [np.zeros_like(p) for p in parameters]
                for windows, y in (data[i] for i in order[k:k + batch]):
                    answers = self.answers(windows)
                    best = answers.argmax(axis=0)
                    top = np.tanh(answers[best, np.arange(len(best))])
                    p = 1 / (1 + np.exp(-np.clip(top @ self.weights + self.offset[0], -30, 30)))
                    # Both classes weigh the same, whatever their shares in the sample.
                    error = (p - y) * (0.5 / share if y else 0.5 / (1 - share))
                    back = error * self.weights * (1 - top * top)
                    seen = windows[best]
                    inputs = self.bytes[seen].reshape(len(best), -1)
                    grads[1] += (inputs * back[:, None]).T
                    grads[2] += back
                    grads[3] += error * top
                    grads[4] += error
                    np.add.at(grads[0], seen, (self.filters.T * back[:, None]).reshape(len(best), WIDTH, -1))
                step += 1
                for p, g, (m, v) in zip(parameters, grads, moments):
                    g /= batch
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)


def score_quality(docs: DataFrame, labels: DataFrame, bad: int = 500, good: int = 900, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (the chance of label 1) and ``predicted``.

    The network learns from at most ``bad`` and ``good`` documents of the two labels.
    """
    sample = [(t.encode(), y) for t, y in labelled_texts(docs, labels, "quality", {0: bad, 1: good})]
    network = None
    if len({y for _, y in sample}) == 2:
        network = Network()
        network.fit(sample)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            scores = [network.score(t.as_py() or b"") if network else 0.5 for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(apply, "doc_id long, held_out boolean, score double") \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
