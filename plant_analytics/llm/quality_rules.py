"""Quality rules learned as a decision list over text statistics.

``text_statistics`` counts words, symbols, repeated lines and repeated
passages of whole texts with built-in functions only. ``learn_decision_list``
learns from labelled rows by sequential covering: it grows a conjunction of
thresholds that separates bad texts from good ones, prunes it on rows held
back for that, removes what the rule covers, and goes on until no further rule
is precise enough. Each growth step reads one histogram of the labelled rows
(feature, bin, label), whose size does not depend on the corpus. The result is
an ordered list of plain Spark conditions that people can read and edit.

Edge cases: a NULL text counts as empty, and an empty text has no words and
zero for every statistic. Rows without a label are not learned from; a
document labelled more than once counts as bad if any label says so. Without
labelled rows, or with only one class among them, the list is empty and
rejects nothing. Repeated rows each get their own result. Other columns of the
input are neither read nor returned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.llm.storage import kept, read_table, row_key, without

#: The ASCII characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8
#: Window positions below this power of two are packed beside a hash in one long.
PACKED = 1 << 20

#: Shares and means that rules may test, as SQL over the statistics. All are comparable between short and long texts.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text if every condition (feature, ">=" or "<", threshold) holds."""

    conditions: tuple[tuple[str, str, float], ...]
    precision: float
    covered: int

    def column(self) -> Column:
        tests = [F.col(f) >= v if op == ">=" else F.col(f) < v for f, op, v in self.conditions]
        return reduce(lambda a, b: a & b, tests)

    def __str__(self) -> str:
        return " and ".join(f"{f} {op} {v:.4g}" for f, op, v in self.conditions)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` with word, symbol, line and repetition counts of the whole text.

    ``n_repeat_words`` counts the words that lie in an eight-word window found
    more than once in the text. Windows are compared by a 64-bit hash of their
    words' hashes. Only texts with such a window pay for locating them.
    ``n_stutters`` counts words equal to the word before, in texts of which
    less than half of the words are distinct (0 in others).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", text.alias("_text"), F.btrim(text, F.lit(SPACES)).alias("_trimmed"))
    split = base.select(
        "doc_id",
        F.when(F.col("_trimmed") == "", F.array().cast("array<string>"))
        .otherwise(F.split("_trimmed", r"[\x20\x09-\x0D]+")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("_lines"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"!+", ""))).alias("n_shouts"),
    )
    hashed = split.select(
        "doc_id", "n_symbols", "n_shouts",
        F.size("_words").alias("n_words"),
        F.length(F.array_join("_words", "")).alias("word_chars"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    # Hashes of two, four and then eight words from each position on; those that run over the end are cut off.
    pairs = hashed.select(
        "*",
        F.expr("transform(_hashes, (h, i) -> xxhash64(h, get(_hashes, i + 1)))").alias("_two"),
        F.expr("case when 2 * size(array_distinct(_hashes)) < n_words "
               "then size(filter(_hashes, (h, i) -> h = get(_hashes, i - 1))) else 0 end").alias("n_stutters"),
    ).drop("_hashes")
    fours = pairs.select("*", F.expr("transform(_two, (h, i) -> xxhash64(h, get(_two, i + 2)))").alias("_four")).drop("_two")
    windows = fours.select(
        "*",
        F.expr(f"slice(transform(_four, (h, i) -> xxhash64(h, get(_four, i + 4))), 1, "
               f"greatest(n_words - {WINDOW - 1}, 0))").alias("_windows"),
    ).drop("_four")
    # Repeated windows: order the positions by hash and keep those whose neighbour has an equal hash.
    # Sorting plain longs is fastest: high bits of the hash, low bits for the position while it fits.
    ordered = windows.select(
        "*",
        F.expr(
            "case when size(array_distinct(_windows)) = size(_windows) then null "
            f"when size(_windows) <= {PACKED} then transform(sort_array(transform(_windows, "
            f"(h, i) -> (h & {-PACKED}L) | i)), p -> cast(p & {PACKED - 1}L as int)) "
            "else transform(sort_array(transform(_windows, (h, i) -> struct(h as h, i as i))), p -> p.i) end"
        ).alias("_order"),
    )
    located = ordered.select(
        "*",
        F.expr(
            "sort_array(filter(_order, (i, k) -> _windows[i] <=> get(_windows, get(_order, k - 1)) "
            "or _windows[i] <=> get(_windows, get(_order, k + 1))))"
        ).alias("_starts"),
    ).drop("_order", "_windows")
    # A window covers eight words, less what the next repeated window covers as well.
    covered = F.expr(
        f"coalesce(aggregate(transform(_starts, (s, k) -> case when k + 1 < size(_starts) "
        f"then least({WINDOW}, _starts[k + 1] - s) else {WINDOW} end), 0, (a, x) -> a + x), 0)"
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_stutters", "n_shouts"]
    return located.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counts],
                          covered.cast("long").alias("n_repeat_words"))


def with_features(stats: DataFrame) -> DataFrame:
    """The statistics with the shares that rules test."""
    return stats.select("*", *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()])


def learn_decision_list(features: DataFrame, labels: DataFrame, bins: int = 64, max_rules: int = 12,
                        max_conditions: int = 3, min_precision: float = 0.95, min_covered: int = 5) -> list[Rule]:
    """Rules that find texts with label 0, from all labelled rows.

    ``features`` has ``doc_id`` and the columns of ``FEATURES``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad). Thresholds are the quantiles of
    the bad rows and of all rows. A third of the labelled rows is held back for
    pruning and for measuring a rule's precision. ``max_rules`` and
    ``max_conditions`` bound the size of the list, not the rows it learns from.
    """
    names = list(FEATURES)
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_good"))
    known = kept(features.select("doc_id", *names).join(marks, "doc_id").select(
        *names, (F.col("_good") == 0).alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")))
    steps = [k / (bins // 2) for k in range(1, bins // 2)]
    cuts_row = known.agg(*[F.percentile_approx(F.when(cond, F.col(n)), steps, 2000).alias(f"{n}_{tag}")
                           for n in names for tag, cond in (("all", F.lit(True)), ("bad", F.col("bad")))]).first()
    if cuts_row is None or cuts_row[f"{names[0]}_bad"] is None:
        return []
    cuts = {}
    for n in names:
        values = sorted({*(cuts_row[f"{n}_all"] or []), *(cuts_row[f"{n}_bad"] or [])})
        # A cut lies halfway between neighbouring values, so that it also holds for values not seen.
        cuts[n] = [(a + b) / 2 for a, b in zip(values, values[1:])] or values

    def bin_of(name: str) -> Column:
        return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts[name]]), lambda c: F.col(name) >= c))

    # Rows alike in every bin become one row with a count.
    table = kept(known.select("bad", "held", *[bin_of(n).alias(n) for n in names])
                 .groupBy("bad", "held", *names).agg(F.count(F.lit(1)).alias("n")))

    def holds(conditions) -> Column:
        tests = [F.col(f) > k if op == ">=" else F.col(f) <= k for f, op, k in conditions]
        return reduce(lambda a, b: a & b, tests, F.lit(True))

    rules: list[Rule] = []
    left = F.lit(True)
    while names and len(rules) < max_rules:
        grown = _grow(table.where(left & ~F.col("held")), names, cuts, holds, max_conditions,
                      min_precision, min_covered)
        if not grown:
            break
        conditions, bad, good = _prune(table.where(left & F.col("held")), grown, holds)
        if bad < min_covered or bad / (bad + good) < min_precision:
            # It does not hold on other rows: look for rules that start from another feature.
            names = [n for n in names if n != grown[0][0]]
            continue
        rules.append(Rule(tuple((f, op, cuts[f][k]) for f, op, k in conditions), bad / (bad + good), bad + good))
        left = left & ~holds(conditions)
    return rules


def _grow(rows: DataFrame, names, cuts, holds, max_conditions: int, precise: float,
          least: int) -> list[tuple[str, str, int]]:
    """Add conditions until the rule covers bad rows only: the broadest one that is precise enough,
    or else the one of highest information gain (as in FOIL)."""
    conditions: list[tuple[str, str, int]] = []
    before = None
    while len(conditions) < max_conditions:
        cells = rows.where(holds(conditions)).select(
            "bad", "n", F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("k")) for f in names])).alias("c")
        ).groupBy("c.f", "c.k", "bad").agg(F.sum("n").alias("n")).collect()
        counts = {f: ([0] * (len(cuts[f]) + 1), [0] * (len(cuts[f]) + 1)) for f in names}
        for f, k, bad, n in cells:
            counts[f][0 if bad else 1][k] += n
        bad_all, good_all = (sum(counts[names[0]][i]) for i in (0, 1))
        if not bad_all:
            return []
        if not good_all and conditions:
            break
        before = math.log2(bad_all / (bad_all + good_all))
        best = (0, 1e-9, None)
        for f in names:
            for k in range(len(cuts[f])):
                low = [sum(c[: k + 1]) for c in counts[f]]
                for op, bad, good in (("<", low[0], low[1]), (">=", bad_all - low[0], good_all - low[1])):
                    if bad:
                        # The added half row keeps tiny pure rules from beating broad ones.
                        gain = bad * (math.log2((bad + 0.5) / (bad + good + 1)) - before)
                        sure = bad if bad >= least and (not good or bad / (bad + good + 1) >= precise) else 0
                        best = max(best, (sure, gain, (f, op, k)), key=lambda x: x[:2])
        if best[2] is None:
            break
        conditions.append(best[2])
    return conditions


def _prune(rows: DataFrame, conditions, holds):
    """The shortest leading part of the rule that is as good on held-back rows, with its bad and good rows there."""
    parts = [conditions[: k + 1] for k in range(len(conditions))]
    got = rows.agg(*[F.coalesce(F.sum(F.when(holds(p) & (F.col("bad") == F.lit(b)), F.col("n"))), F.lit(0)).alias(f"c{i}_{int(b)}")
                     for i, p in enumerate(parts) for b in (True, False)]).first()
    best = None
    for i, p in enumerate(parts):
        bad, good = got[f"c{i}_1"], got[f"c{i}_0"]
        worth = (bad - good) / (bad + good) if bad + good else -1.0
        if best is None or worth > best[0] + 1e-3:
            best = (worth, p, bad, good)
    return best[1:]


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects the row, or NULL; an ordered conditional expression."""
    if not rules:
        return F.lit(None).cast("int")
    chain = F.when(rules[0].column(), 1)
    for k, rule in enumerate(rules[1:], 2):
        chain = chain.when(rule.column(), k)
    return chain.cast("int")


def repeats_itself(percent: int) -> Column:
    """Whether more than ``percent`` of a text's words lie in repeated passages."""
    return 100 * F.col("n_repeat_words") > percent * F.col("n_words")


def judge(docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Statistics and verdict per document: ``base_failed`` for texts that are too short or repeat
    themselves too much, ``rule`` for the learned rule that rejects it, ``kept`` if neither does."""
    features = kept(with_features(text_statistics(docs)))
    rules = learn_decision_list(features, labels)
    base = (F.col("n_words") < min_words) | repeats_itself(max_repeat_percent)
    return features.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), rejected_by(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def drop_rejected(docs: DataFrame, labels: DataFrame, max_repeat_percent: int = 30) -> DataFrame:
    """``docs`` without those that repeat themselves too much or that a learned rule rejects. Short ones stay."""
    # Labels go by doc_id, verdicts by row.
    ids = F.struct("doc_id", row_key().alias("row")).alias("doc_id")
    features = kept(with_features(text_statistics(docs.select(ids, "text")))
                    .select("doc_id.*", *FEATURES, repeats_itself(max_repeat_percent).alias("repeats")))
    rules = learn_decision_list(features, labels)
    return without(docs, features.where(F.col("repeats") | rejected_by(rules).isNotNull()).select("row"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and keep-or-reject verdict of every document."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
