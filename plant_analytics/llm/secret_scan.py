"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Three patterns find assignments of passwords and the like, cloud access keys
and long hex strings. Beyond them, every long run of key characters is a
candidate. Its encoding is inferred from its characters (hex, base 32, base 36
or base 64), and its characters, as numbers in that encoding's alphabet, are tested
three ways: a chi-squared test of their uniformity, a test of the number of runs of
capitals, small letters and digits, and the correlation of neighbours. What people write fails
these tests, keys pass them.

The smallest of the three p-values, times three, says how well a candidate
agrees with randomness. Letters of one case may be grouped by separators, as in
licence keys; those that a string has then count as characters of its alphabet.
Short strings can hardly fail, so the candidates are
judged by length class: the Benjamini-Hochberg rule marks those of a class that
are not random, at a false-discovery rate of 5 percent, and the rest are
secrets. Its ranks come from a histogram of p-values, so no class of
candidates is sorted or gathered.

All of it is built-in functions. Offsets are code points: matches and the text
between them alternate, so their lengths add up to positions.

Edge cases: a NULL text counts as empty, and an empty text has no spans.
Repeated rows get equal results. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plant_analytics.llm.storage import kept, read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
KINDS = ("assign", "access", "hex", "random")
BASE16 = "0123456789ABCDEF"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: p-values are ranked in steps of a twentieth of a power of ten.
STEPS = 20


def matches(text: str, pattern: str, keep: str, value_group: int = 0) -> Column:
    """Spans (``start``, ``stop``, ``value``) of the pattern's matches that satisfy ``keep``, SQL over ``v`` (the
    value) and ``m`` (the match)."""
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    all_matches = f"regexp_extract_all({text}, {quoted}, 0)"
    values = f"regexp_extract_all({text}, {quoted}, {value_group})"
    spans = (
        f"aggregate(zip_with(zip_with({all_matches}, {values}, (m, v) -> struct(m, v)), split({text}, {quoted}, -1), "
        "(x, gap) -> struct(x.m as m, x.v as v, length(gap) as gap)), "
        "struct(0 as at, cast(array() as array<struct<start:int,stop:int,value:string>>) as found), "
        "(a, x) -> struct(a.at + x.gap + coalesce(length(x.m), 0) as at, "
        f"case when x.m is not null and {keep.replace('{v}', 'x.v').replace('{m}', 'x.m')} then concat(a.found, array(struct("
        "a.at + x.gap as start, a.at + x.gap + length(x.m) as stop, x.v as value))) else a.found end as found), "
        "a -> a.found)"
    )
    none = "cast(array() as array<struct<start:int,stop:int,value:string>>)"
    return F.expr(f"case when {text} rlike {quoted} then {spans} else {none} end")


def known_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of each known form, and the candidates for the tests of randomness."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.select(
        "doc_id", matches("text", ASSIGN, "length({v}) >= 6", 2).alias("assign"), matches("text", ACCESS, "length({m}) >= 20").alias("access"),
        matches("text", HEX, "true").alias("hex"),
        matches("text", CANDIDATE, "{m} rlike '[0-9]' and {m} rlike '[A-Za-z]'").alias("candidates"),
    )


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` in either direction, to about one percent."""
    x = F.abs(z)
    return F.least(F.lit(1.0), F.exp(-0.717 * x - 0.416 * x * x))


def randomness(candidates: DataFrame) -> DataFrame:
    """The distinct strings in ``value`` with ``p``, their agreement with randomness. Each has a letter and a digit."""
    v = F.col("value")
    both = v.rlike("[a-z]") & v.rlike("[A-Z]")
    digits = F.when(v.rlike("^([0-9a-f+/_-]+|[0-9A-F+/_-]+)$"), BASE16).when(v.rlike("^[A-Z2-7]+$"), BASE32).otherwise(BASE36)
    separators = F.array_join(F.array_distinct(F.split(F.regexp_replace(v, "[A-Za-z0-9]+", ""), "")), "")
    coded = candidates.select("value").distinct().select(
        "value", F.when(both, F.lit(BASE64)).otherwise(F.concat(digits, separators)).alias("alphabet"),
        F.when(both, F.translate(v, "-_", "+/")).otherwise(F.upper(v)).alias("chars"),
        # How many characters of the alphabet are of each kind: capitals, small letters and digits.
        F.when(both, F.array(*map(F.lit, (26, 26, 10)))).otherwise(F.array(*[
            F.length(F.regexp_replace(digits, others, "")) for others in ("[^A-Z]", "[^0-9]")])).alias("kinds"),
    ).select("value", "kinds", F.length("alphabet").alias("k"), F.length("chars").cast("double").alias("n"),
             F.transform(F.split("chars", ""), lambda c: F.instr(F.col("alphabet"), c)).alias("x"))
    # Separators stand between the words of a name, so they do not break a run.
    plain = F.regexp_replace(v, "[/+_-]", "")
    sums = coded.select(
        "value", "k", "n", *[F.expr(f"aggregate(kinds, 0D, (a, b) -> a + pow(b / aggregate(kinds, 0, (x, y) -> x + y), {power}))").alias(f"same{power}")
                             for power in (2, 3)],
        F.expr("aggregate(transform(array_distinct(x), c -> pow(size(filter(x, y -> y = c)), 2)), 0D, (a, b) -> a + b)").alias("squares"),
        F.length(plain).cast("double").alias("plain"),
        F.length(reduce(lambda text, kind: F.regexp_replace(text, f"[{kind}]{{2,}}", kind[0]), ("A-Z", "a-z", "0-9"), plain)).alias("runs"),
        F.expr("aggregate(transform(x, (c, i) -> (c - (k + 1) / 2D) * (x[greatest(i - 1, 0)] - (k + 1) / 2D) * if(i > 0, 1, 0)), "
               "0D, (a, b) -> a + b)").alias("products"),
    )
    k, n = F.col("k"), F.col("n")
    free = k - 1
    chi = k * F.col("squares") / n - n
    uniform = (F.pow(chi / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    # The chance that neighbours are of one kind, and how far neighbouring pairs go together in that.
    same, together = F.col("same2"), F.col("same3") - F.pow("same2", F.lit(2))
    pairs = F.greatest(F.col("plain") - 1, F.lit(1))
    runs = (1 + pairs * (1 - same) - F.col("runs")) / F.sqrt(pairs * (same * (1 - same) + 2 * together))
    serial = F.col("products") / (F.sqrt(n - 1) * (k * k - 1) / 12)
    # Too even a spread of characters or too many runs are no sign of writing, so only the opposite counts against a string.
    worst = F.least(_tail(F.greatest(uniform, F.lit(0.0))), _tail(F.greatest(runs, F.lit(0.0))), _tail(serial))
    return sums.select("value", F.floor(F.log2("n") * 2).cast("int").alias("length_class"), F.least(F.lit(1.0), 3 * worst).alias("p"))


def random_strings(tested: DataFrame, rate: float = 0.05) -> DataFrame:
    """The strings that the Benjamini-Hochberg rule does not mark as written by people, judged by length class."""
    step = F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * STEPS).cast("int")
    tested = tested.withColumn("step", step)
    counts = tested.groupBy("length_class", "step").agg(F.count(F.lit(1)).alias("n"))
    falling = Window.partitionBy("length_class").orderBy(F.col("step").desc())
    marked = counts.select(
        "length_class", "step", F.sum("n").over(falling).alias("rank"), F.sum("n").over(Window.partitionBy("length_class")).alias("all"),
    ).where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= rate * F.col("rank") / F.col("all")) \
        .groupBy("length_class").agg(F.min("step").alias("limit"))
    return tested.join(marked, "length_class", "left").where(F.col("limit").isNull() | (F.col("step") < F.col("limit"))).select("value")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document the spans of each kind, as arrays of (``start``, ``stop``, ``value``); ``random`` holds strings
    found by the tests only."""
    found = kept(known_spans(docs).withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    secret = each.join(random_strings(randomness(each)), "value").groupBy("row").agg(
        F.collect_list(F.struct("start", "stop", "value")).alias("random"))
    overlaps = "exists(concat(assign, access, hex), b -> b.start < r.stop and r.start < b.stop)"
    none = F.expr("cast(array() as array<struct<start:int,stop:int,value:string>>)")
    return found.join(secret, "row", "left").withColumn("random", F.coalesce("random", none)) \
        .select("doc_id", "assign", "access", "hex", F.expr(f"filter(random, r -> not {overlaps})").alias("random"))


def _joined(kinds: tuple[str, ...]) -> Column:
    """All spans of the kinds as ``kind:start:stop``, by start and then in the order of the kinds."""
    parts = ", ".join(f"transform({kind}, s -> struct(s.start as at, {k} as k, concat('{kind}:', s.start, ':', s.stop) as text))"
                      for k, kind in enumerate(kinds))
    return F.expr(f"array_join(transform(sort_array(concat({parts})), s -> s.text), ',')")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number and places of secrets in every document."""
    found = secret_spans(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_joined(KINDS[:3]), 256).alias("base_sha256"), _joined(KINDS).alias("spans"),
    )
