"""Scoring texts with a trigram language model learned from the same corpus.

A word's probability is taken after the two words before it, smoothed towards
that after one, which is smoothed towards the word's own frequency:
p(w | g h) = (c(g h w) + m p(w | h)) / (c(g h) + m), with m = ``PRIOR``, and
likewise for p(w | h). The counts are kept in tries of Elias-Fano lists, dealt
over tasks, as a model of a large corpus fits no single machine. Pairs and
triples are stored as probabilities after their first word, whose count every
block knows, so triples of a frequent pair can lie in several tries.

The corpus is read and split into words once, and written as blocks of coded
texts. What a block needs to know is asked for in bulk, each distinct word,
pair or triple once per block:

1. Word shards add up the counts of each word over all blocks and answer with
   the word's number and count.
2. Pair shards add up the counts of pairs and triples, build a trie of those
   seen in training, and answer every one asked for with its quantised
   probability. Those that start with very frequent words are dealt over
   several shards.
3. Each block puts the answers together and scores its documents.

Edge cases: a NULL text counts as empty, and an empty text is just the end
token. Documents without ``doc_id`` are learned from. Repeated rows are scored
and counted each. Without training documents all probabilities follow from
the smoothing alone. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.llm.elias_fano import NgramTrie
from plant_analytics.llm.storage import kept, read_table
from plant_analytics.llm.words import distinct, mixed, numbered, slices, word_hashes, words_of

PRIOR = 4.0
BLOCK_BYTES = 12_000_000
#: Entries that a shard's task holds.
SHARD_ENTRIES = 2_000_000
#: Numbers of the tokens that stand for a text's end and start; words come after.
END, START, FIRST_WORD = 0, 1, 1 << 32


def pack(values: np.ndarray) -> bytes:
    """An integer array, compressed with equal bytes of neighbouring values side by side."""
    values = values.astype(np.int64)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data) -> np.ndarray:
    data = data.as_buffer()
    n = int.from_bytes(data[:8].to_pybytes(), "little")
    if not n:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=n * 8, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def coded_blocks(docs: DataFrame, held_out_of: int, held_out: int) -> DataFrame:
    """Blocks of documents with their texts as numbers of the block's own sorted vocabulary.

    A document is held out if crc32(doc_id as text) mod ``held_out_of`` is ``held_out``.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BLOCK_BYTES):
            words, starts = words_of(batch.column("text"))
            codes, hashes, _ = word_hashes(words)
            order = np.argsort(hashes)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            codes, lengths = rank[codes] if len(codes) else np.zeros(0, np.int64), np.diff(starts)
            ids = batch.column("doc_id").to_pylist()
            train = np.array([i is None or zlib.crc32(str(i).encode()) % held_out_of != held_out for i in ids])
            counts = np.bincount(codes[np.repeat(train, lengths)], minlength=len(order))
            columns = [pack(codes), pack(lengths), pack(train), pack(hashes[order].view(np.int64)), pack(counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], pa.binary()) for x in columns]
                + [pa.array([ids], pa.list_(pa.int64())), pa.array([len(order)], pa.int64()), pa.array([len(codes)], pa.int64()),
                   pa.array([int(counts.sum())], pa.int64()), pa.array([int(train.sum())], pa.int64())],
                ["codes", "lengths", "train", "hashes", "counts", "ids", "n_words", "n_tokens", "n_train", "n_train_docs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        code, "codes binary, lengths binary, train binary, hashes binary, counts binary, ids array<long>, "
              "n_words long, n_tokens long, n_train long, n_train_docs long").withColumn("block", F.monotonically_increasing_id())


def _rows(columns: dict[str, tuple[pa.DataType, list]]) -> pa.Table:
    return pa.table({name: pa.array(values, kind) for name, (kind, values) in columns.items()})


def word_requests(blocks: DataFrame, shards: int) -> DataFrame:
    """Each block's words and training counts, a row per shard. A shard is a range of word hashes."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
        for batch in batches:
            for block, hashes, counts in zip(*[batch.column(c) for c in ("block", "hashes", "counts")]):
                hashes, counts = unpack(hashes), unpack(counts)
                cuts = np.concatenate([[0], np.searchsorted(hashes.view(np.uint64), edges), [len(hashes)]])
                some = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
                yield from _rows({
                    "shard": (pa.int64(), some), "block": (pa.int64(), [block.as_py()] * len(some)),
                    "hashes": (pa.binary(), [pack(hashes[cuts[k]:cuts[k + 1]]) for k in some]),
                    "counts": (pa.binary(), [pack(counts[cuts[k]:cuts[k + 1]]) for k in some]),
                }).to_batches()

    return blocks.select("block", "hashes", "counts").mapInArrow(ask, "shard long, block long, hashes binary, counts binary")


def answer_words(table: pa.Table) -> pa.Table:
    """For one shard: each word's number (0 if it is in no training text) and count, per block that asked."""
    asked = [unpack(x).view(np.uint64) for x in table.column("hashes")]
    words, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.zeros(len(words), np.int64)
    np.add.at(totals, place, np.concatenate([unpack(x) for x in table.column("counts")]))
    shard = table.column("shard")[0].as_py()
    numbers = np.where(totals > 0, (shard + 1) * FIRST_WORD + np.arange(len(words)), 0)
    places = np.split(place, np.cumsum([len(x) for x in asked])[:-1])
    first = [int((totals > 0).sum())] + [0] * (len(asked) - 1)
    return pa.table({"block": table.column("block"), "part": table.column("shard"), "kind": pa.array(["word"] * len(asked)),
                     "a": pa.array([pack(numbers[p]) for p in places], pa.binary()),
                     "b": pa.array([pack(totals[p]) for p in places], pa.binary()), "n_new": pa.array(first, pa.int64())})


ANSWER = "block long, part long, kind string, a binary, b binary, n_new long"


class Block:
    """A block's tokens with the answers of the word shards, and its distinct word pairs and triples."""

    def __init__(self, block: pa.Table, answers: pa.Table, documents: int):
        row = {c: block.column(c)[0] for c in block.column_names}
        codes, lengths, self.train = unpack(row["codes"]), unpack(row["lengths"]), unpack(row["train"]).astype(bool)
        self.ids, self.held = row["ids"], ~self.train
        words = sorted((r for r in zip(*[answers.column(c).to_pylist() if c in ("part", "kind") else answers.column(c)
                                         for c in ("part", "kind", "a", "b")]) if r[1] == "word"), key=lambda r: r[0])
        none = [np.zeros(0, np.int64)]
        # The block's vocabulary, with the end and the start token in front.
        self.numbers = np.concatenate([[END, START], *([unpack(r[2]) for r in words] or none)])
        self.counts = np.concatenate([[documents, documents], *([unpack(r[3]) for r in words] or none)])
        self.lengths = lengths + 1
        ends = np.cumsum(self.lengths) - 1
        self.tokens = np.zeros(int(self.lengths.sum()), np.int64)
        inner = np.ones(len(self.tokens), bool)
        inner[ends] = False
        self.tokens[inner] = codes + 2
        before = np.concatenate([[1], self.tokens[:-1]])
        before[ends[:-1] + 1] = 1
        self.before, self.starts = before, ends - self.lengths + 1
        # Pairs with a word that training has not seen need no answer.
        self.known = ((self.numbers > START) | (np.arange(len(self.numbers)) < 2))
        self.asked = self.known[self.tokens] & self.known[before]
        self.pairs, self.pair_place = numbered(before[self.asked] * len(self.numbers) + self.tokens[self.asked])
        self.first, self.second = np.divmod(self.pairs, len(self.numbers))
        # A triple is the pair at the token before, and the token. A text's first token has none.
        pair_at = np.full(len(self.tokens), -1, np.int64)
        pair_at[self.asked] = self.pair_place
        self.pair_before = np.concatenate([[-1], pair_at[:-1]])
        self.pair_before[self.starts] = -1
        self.in_triple = self.asked & (self.pair_before >= 0)
        self.triples, self.triple_place = numbered(
            self.pair_before[self.in_triple] * len(self.numbers) + self.tokens[self.in_triple])
        self.pair_of, self.third = np.divmod(self.triples, len(self.numbers))

    def seen(self, count: int, places: np.ndarray, where: np.ndarray) -> np.ndarray:
        """How often each of ``count`` pairs or triples is in the block's training texts; ``places`` are those of the tokens ``where``."""
        return np.bincount(places[np.repeat(self.train, self.lengths)[where]], minlength=count)

    def deal(self, shards: int, tokens: int) -> None:
        """Deal pairs and triples over shards.

        A pair goes by its first word, and for frequent first words by the second as well. A triple goes with its pair, unless
        both words of the pair are frequent: then it goes by the third word too, and the pair is listed again in that shard.
        """
        spread = lambda counts: (1 + counts * shards * 4 // max(tokens, 1)).astype(np.uint64)
        step, names = np.uint64(0x9E3779B97F4A7C15), self.numbers.view(np.uint64)
        key = names[self.first] + mixed(names[self.second]) % spread(self.counts[self.first]) * step
        self.home = (mixed(key) % np.uint64(shards)).astype(np.int64)
        rarer = np.minimum(self.counts[self.first], self.counts[self.second])
        lot = mixed(names[self.third]) % spread(rarer)[self.pair_of]
        shard = (mixed(key[self.pair_of] + mixed(lot) * (lot > 0)) % np.uint64(shards)).astype(np.int64)
        self.order = np.argsort(shard, kind="stable")
        n = max(len(self.pairs), 1)
        wanted = shard * n + self.pair_of
        #: Pairs by shard, those that are listed for their triples alone included.
        self.listed = distinct(np.concatenate([self.home * n + np.arange(len(self.pairs)), wanted]))
        self.listed_shard, self.listed_pair = np.divmod(self.listed, n)
        self.at_home = self.home[self.listed_pair] == self.listed_shard
        self.n_thirds = np.bincount(np.searchsorted(self.listed, wanted), minlength=len(self.listed))

    def questions(self, shards: int) -> pa.Table:
        """A row for each shard that the block has pairs for."""
        pair, shard = self.listed_pair, self.listed_shard
        seen = self.seen(len(self.pairs), self.pair_place, self.asked)[pair] * self.at_home
        thirds = self.seen(len(self.triples), self.triple_place, self.in_triple)[self.order]
        by_pair = {"first": self.numbers[self.first[pair]], "second": self.numbers[self.second[pair]], "seen": seen,
                   "context_count": self.counts[self.first[pair]], "n_thirds": self.n_thirds}
        by_triple = {"third": self.numbers[self.third[self.order]], "third_seen": thirds}
        cuts = np.searchsorted(shard, np.arange(shards + 1))
        triple_cuts = np.concatenate([[0], np.cumsum(self.n_thirds)])[cuts]
        some = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
        return _rows({"shard": (pa.int64(), some)}
                     | {c: (pa.binary(), [pack(v[cuts[k]:cuts[k + 1]]) for k in some]) for c, v in by_pair.items()}
                     | {c: (pa.binary(), [pack(v[triple_cuts[k]:triple_cuts[k + 1]]) for k in some]) for c, v in by_triple.items()})

    def probabilities(self, answers: list[tuple], single: np.ndarray) -> np.ndarray:
        """The probability of every token, from the answers in the order of their shards and the words' own frequencies."""
        pairs, triples = np.zeros(len(self.pairs)), np.zeros(len(self.triples))
        if answers:
            codes = np.concatenate([unpack(a) for a, _ in answers])
            pairs[self.listed_pair[self.at_home]] = NgramTrie.probability(codes[self.at_home])
            triples[self.order] = NgramTrie.probability(np.concatenate([unpack(b) for _, b in answers]))
        counts = np.where(self.known, self.counts, 0)
        follows = np.zeros(len(self.tokens))
        follows[self.asked] = pairs[self.pair_place]
        after_one = follows + PRIOR / (counts[self.before] + PRIOR) * single[self.tokens]
        # Back from probabilities after the first word to counts; those up to 13 come out exactly.
        weight = self.counts[self.first] + PRIOR
        pair_counts, triple_counts = np.rint(pairs * weight), np.rint(triples * weight[self.pair_of])
        has_pair = self.pair_before >= 0
        context = np.zeros(len(self.tokens))
        context[has_pair] = pair_counts[self.pair_before[has_pair]]
        found = np.zeros(len(self.tokens))
        found[self.in_triple] = triple_counts[self.triple_place]
        # Rounding must not make a triple more frequent than its pair.
        return (np.minimum(found, context) + PRIOR * after_one) / (context + PRIOR)


def answer_pairs(table: pa.Table) -> pa.Table:
    """For one shard: a trie of the pairs and triples seen in training, and the codes of all that were asked for, per block."""
    column = lambda name: [unpack(x) for x in table.column(name)]
    firsts, thirds = column("first"), column("third")
    first, second, seen, context, n_thirds = np.concatenate(firsts), *[
        np.concatenate(column(c)) for c in ("second", "seen", "context_count", "n_thirds")]
    first_words, first = numbered(first)
    second_words, second = numbered(second)
    keys, pair = numbered(first * len(second_words) + second)
    a, b = first_words[keys // len(second_words)].view(np.uint64), second_words[keys % len(second_words)].view(np.uint64)
    weight = np.empty(len(keys))
    weight[pair] = context + PRIOR
    count = np.bincount(pair, seen, len(keys))

    third_words, third = numbered(np.concatenate(thirds))
    keys, triple = numbered(np.repeat(pair, n_thirds) * len(third_words) + third)
    above, third = np.divmod(keys, max(len(third_words), 1))
    third = third_words[third].view(np.uint64)
    third_count = np.bincount(triple, np.concatenate(column("third_seen")), len(keys))

    # A pair is in the trie if training has it, or a triple that starts with it.
    followed = third_count > 0
    trained = count > 0
    trained[above[followed]] = True
    trie = NgramTrie(a[trained], b[trained], count[trained] / weight[trained])
    trie.grow((np.cumsum(trained) - 1)[above[followed]], third[followed], third_count[followed] / weight[above[followed]])
    # Blocks ask for the same pairs and triples; each is looked up once.
    places = trie.find(a, b)
    codes = trie.levels[0].codes_at(places)[pair]
    third_codes = trie.levels[1].codes_at(trie.levels[1].find(places[above], third))[triple]
    parts = lambda values, like: pa.array([pack(p) for p in np.split(values, np.cumsum([len(x) for x in like])[:-1])], pa.binary())
    return pa.table({"block": table.column("block"), "part": table.column("shard"), "kind": pa.array(["pair"] * len(firsts)),
                     "a": parts(codes, firsts), "b": parts(third_codes, thirds), "n_new": pa.array([0] * len(firsts), pa.int64())})


def score_texts(docs: DataFrame, held_out_of: int = 7, held_out: int = 2) -> DataFrame:
    """``doc_id``, ``held_out``, token counts, the score by word frequencies alone (``base_score``) and
    the model's log10 probability of the text (``score``)."""
    blocks = kept(coded_blocks(docs, held_out_of, held_out))
    totals = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_words", "n_tokens", "n_train", "n_train_docs")]).first()
    documents = totals["n_train_docs"]
    tokens = totals["n_train"] + documents
    word_shards = 1 + totals["n_words"] // SHARD_ENTRIES
    pair_shards = 1 + totals["n_tokens"] // SHARD_ENTRIES
    words = kept(word_requests(blocks, word_shards).groupBy("shard").applyInArrow(answer_words, ANSWER))
    distinct_words = (words.agg(F.sum("n_new")).first()[0] or 0) + (documents > 0)

    def ask(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(block, answers, documents)
        own.deal(pair_shards, tokens)
        rows = own.questions(pair_shards)
        return rows.add_column(1, "block", pa.array([block.column("block")[0].as_py()] * len(rows), pa.int64()))

    by_block = blocks.select("block", "codes", "lengths", "train", "ids").groupBy("block")
    requests = by_block.cogroup(words.groupBy("block")).applyInArrow(
        ask, "shard long, block long, first binary, second binary, seen binary, context_count binary, n_thirds binary, "
             "third binary, third_seen binary")
    pairs = requests.groupBy("shard").applyInArrow(answer_pairs, ANSWER)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(block, answers, documents)
        own.deal(pair_shards, tokens)
        got = sorted((r for r in zip(answers.column("part").to_pylist(), answers.column("kind").to_pylist(), answers.column("a"), answers.column("b"))
                      if r[1] == "pair"), key=lambda r: r[0])
        counts = np.where(own.known, own.counts, 0)
        single = (counts + 1) / (tokens + distinct_words + 1)
        probability = own.probabilities([r[2:] for r in got], single)
        per_text = lambda x: np.add.reduceat(x, own.starts)
        n = len(own.lengths)
        return pa.table({
            "doc_id": own.ids.values.cast(pa.int64()), "held_out": pa.array(own.held), "n_tokens": pa.array(own.lengths, pa.int64()),
            "n_known": pa.array(per_text((counts[own.tokens] > 0).astype(np.int64)), pa.int64()),
            "train_tokens": pa.array([tokens] * n, pa.int64()), "base_score": pa.array(per_text(np.log10(single)[own.tokens])),
            "score": pa.array(per_text(np.log10(probability))),
        })

    return by_block.cogroup(words.union(pairs).groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of the corpus."""
    return score_texts(read_table(spark, folder, "documents"))
