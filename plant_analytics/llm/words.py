"""Words and shingles of text batches as 64-bit hashes, computed on Arrow and numpy arrays.

Words are the runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z in lower case. A shingle is a run
of consecutive words; a text with fewer words than that is one shingle of all
its words, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are worked on in slices of about this many bytes, so that memory does not depend on a batch's texts.
SLICE_BYTES = 4_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``limit`` bytes of text, at least one row each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            # Copied, not sliced: the string kernels used here misread arrays that start at an offset.
            yield batch.take(pa.array(np.arange(start, stop)))
            start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and for each text where its words start, with the end of the last."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    flat, offsets = lists.flatten(), np.asarray(lists.offsets).astype(np.int64)
    offsets = offsets - offsets[0]
    there = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(there.to_numpy(zero_copy_only=False))])
    return flat.filter(there), before[offsets]


def word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The code of each word within the batch, and by code its 64-bit hash and the word."""
    coded = words.dictionary_encode()
    names = coded.dictionary
    by_code = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in names.cast(pa.large_binary()).to_pylist()),
                          np.uint64, len(names))
    return coded.indices.to_numpy(zero_copy_only=False), by_code, names


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``width`` words."""
    words, starts = words_of(texts)
    codes, by_code, _ = word_hashes(words)
    hashes = by_code[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled = rolling(hashes, width)
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= width:
            yield distinct(rolled[a:b - width + 1])
        else:
            yield rolling(hashes[a:b], b - a) if b > a else hashes[:0]


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` hashes, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    total = np.full(n, np.uint64(width))
    for k in range(width):
        total = (total + hashes[k:k + n]) * _STEP
        total ^= total >> np.uint64(32)
    return mixed(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in order (a plain sort is several times as fast as ``numpy.unique`` here)."""
    x = np.sort(hashes)
    first = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=first[1:])
    return x[first]


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = np.argsort(values)
    x = values[order]
    first = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=first[1:])
    place = np.empty(len(x), np.int64)
    place[order] = np.cumsum(first) - 1
    return x[first], place
