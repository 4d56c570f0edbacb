"""The language of texts, by error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
byte n-grams says whether a text belongs to the languages that have the bit set.
The language whose codeword is nearest to the answers wins. Each answer counts
by its certainty and by how reliable its classifier was on texts that it had not
learned from, so a few wrong bits do no harm. A text nearly as near to a second
codeword is flagged as ambiguous.

The classifiers are fitted in numpy on windows from a bounded sample of
documents; a window may lie anywhere in its document. Spark then reads all texts
whole, in chunks that overlap by an n-gram.

Edge cases: NULL and letterless texts get ``und`` and the score 0, and so does
every text if no language could be learned. With a single language every text
with a letter gets it, with the score 1. A tie goes to the language that sorts
first. Repeated rows get equal answers. Other columns are never seen by the
classifiers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plant_analytics.llm.samples import held_out
from plant_analytics.llm.storage import kept, read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
ORDERS = (1, 2, 3, 4)
CHUNK = 65_536
#: Bytes as letters of n-grams: A-Z in lower case, all other ASCII characters as a space.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def hashed_grams(text: bytes) -> Iterator[np.ndarray]:
    """The buckets of the text's n-grams that end in a letter, by chunks of the text."""
    for start in range(0, len(text), CHUNK):
        # Three bytes of context come before each chunk; the text's edges count as spaces.
        before = text[max(0, start - 3):start].rjust(3)
        x = _LETTERS[np.frombuffer(before + text[start:start + CHUNK], np.uint8)]
        letter = np.flatnonzero(x[3:] != 32) + 3
        key = np.zeros(len(letter), np.uint32)
        for n in ORDERS:
            key = key | x[letter - n + 1] << np.uint32(8 * (n - 1))
            yield (key * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(16)


def codewords(languages: int, most: int = 31, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language. Few languages get every possible split in two, many get random ones."""
    if languages < 2:
        return np.zeros((languages, 0))
    if 2 ** (languages - 1) - 1 <= most:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    bits = max(most, 4 * int(np.ceil(np.log2(languages))))
    random = np.random.default_rng(seed)
    # Half of the languages on each side of a split; of some codes, the one whose closest pair is furthest apart.
    codes = (np.stack([random.permutation(languages) % 2 for _ in range(bits)], axis=1) * 2.0 - 1 for _ in range(50))
    return min(codes, key=lambda c: (c @ c.T - 2 * bits * np.eye(languages)).max())


class LanguageCodes:
    """The codewords, the bits' classifiers and how much each counts."""

    def __init__(self, texts: list[tuple[bytes, str]]):
        self.languages = sorted({name for _, name in texts})
        self.codes = codewords(len(self.languages))
        number = {name: k for k, name in enumerate(self.languages)}
        owner = np.array([number[name] for _, name in texts])
        learn = np.arange(len(texts)) % 4 != 3
        counts = np.zeros((len(self.languages), BUCKETS))
        for k in np.flatnonzero(learn):
            for grams in hashed_grams(texts[k][0]):
                counts[owner[k]] += np.bincount(grams, minlength=BUCKETS)
        # All languages weigh the same, however many texts they have.
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        up, down = self.codes.T > 0, self.codes.T < 0
        self.weights = np.log((up @ share) / up.sum(axis=1)[:, None] / ((down @ share) / down.sum(axis=1)[:, None])).T.astype(np.float32)
        self.slope, self.trust = np.ones(len(up)), np.ones(len(up))
        # The other texts show how sure an answer is and how often it is right.
        tests = [k for k in np.flatnonzero(~learn) if texts[k][0]]
        if tests and len(up):
            means, wanted = np.stack([self.means(texts[k][0]) for k in tests]), self.codes[owner[tests]]
            for b in range(len(up)):
                self.slope[b] = certainty(means[:, b] * wanted[:, b])
            self.trust = 1 - 2 * np.clip(((means * wanted <= 0).sum(axis=0) + 1) / (len(tests) + 2), 0, 0.49)

    def means(self, text: bytes) -> np.ndarray:
        """Each classifier's mean log odds over the text's n-grams."""
        total, n = np.zeros(self.weights.shape[1]), 0
        for grams in hashed_grams(text):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        return total / max(1, n)

    def decode(self, text: bytes) -> tuple[str, float, bool]:
        """The nearest language, its share among all by closeness, and whether another is nearly as near."""
        margin = self.means(text) * self.slope
        loss = np.logaddexp(0, -self.codes * margin) @ self.trust
        near = np.exp(loss.min() - loss)
        best = int(near.argmax())
        return self.languages[best], float(near[best] / near.sum()), bool((near > 0.25).sum() > 1)


def certainty(margins: np.ndarray) -> float:
    """The factor that makes a classifier's answers likeliest, found by a search over powers of two."""
    factors = 2.0 ** np.arange(-2, 7)
    return float(factors[np.argmin([np.logaddexp(0, -f * margins).mean() + 1e-4 * f for f in factors])])


def sampled_windows(docs: DataFrame, sample: int, languages: int, length: int) -> list[tuple[bytes, str]]:
    """Windows of ``length`` characters, and short pieces of them, from about ``sample`` documents, the same number per language.

    Only the ``languages`` most frequent values of ``lang`` are learned.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    frequent = kept(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(languages))
    each = -(-sample // max(1, frequent.count()))
    lot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    start = F.pmod(F.xxhash64(F.lit("window"), F.col("doc_id"), F.col("text")), F.greatest(F.lit(1), F.length("text") - length)).cast("int") + 1
    # Of each language only the documents with the lowest lots are compared, about four times as many as needed.
    windows = known.join(F.broadcast(frequent), "lang").withColumn("lot", lot).where(F.col("lot") * F.col("n") <= 4 * each) \
        .select("lang", "lot", F.substr("text", start, F.lit(length)).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    rows = windows.withColumn("place", place).where(F.col("place") <= each).orderBy("place", "lang").collect()
    found = []
    for row in rows:
        words = row["text"].split()
        for piece in (words, words[:12], words[12:16]):
            if piece:
                found.append((" ".join(piece).encode(), row["lang"]))
    return found


def identify_languages(docs: DataFrame, learn_from: DataFrame, sample: int = 2000, languages: int = 200, length: int = 2000) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each of ``docs``.

    ``learn_from`` has ``doc_id``, ``text`` and ``lang``.
    """
    texts = sampled_windows(learn_from.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")),
                            sample, languages, length)
    codes = LanguageCodes(texts) if texts else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = [codes.decode(t.as_py()) if codes and there.as_py() else (UNKNOWN, 0.0, False)
                       for t, there in zip(batch.column("text").cast(pa.large_binary()), batch.column("letters"))]
            names, scores, doubts = zip(*answers) if answers else ((), (), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:1], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "ambiguous"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(apply, "doc_id long, lang_pred string, score double, ambiguous boolean")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    return identify_languages(docs, docs.where(~apart)).select("doc_id", apart.alias("held_out"), "lang_pred", "score", "ambiguous")
