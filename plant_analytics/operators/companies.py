"""Suppliers and buyers that were entered more than once under slightly different names.

Comparing every name with every other would take a number of comparisons that grows
with the square of the company list. But of two names that differ by at most two
characters, cut the one into three parts: at least one part stands unchanged in the
other, at most two places away. So names are looked up by their parts, and only names
that share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plant_analytics.functions.groups import linked_groups


def plain_name(name: Column) -> Column:
    """The name in lower case with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def alike_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct names in ``name``, within each ``kind``, that differ by at most ``max_edits``
    insertions, deletions or replacements and whose digits are equal."""
    named = names.select("kind", "name", F.length("name").alias("size"), F.regexp_replace("name", "[^0-9]", "").alias("digits"))
    parts, place = max_edits + 1, F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    start, stop = F.floor(F.col("part") * F.col("size") / parts), F.floor((F.col("part") + 1) * F.col("size") / parts)
    cut = named.select("kind", "digits", "size", F.col("name").alias("a"), place) \
        .withColumn("piece", F.substr("a", start.cast("int") + 1, (stop - start).cast("int")))
    near = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    # The lengths that a partner may have, and where each of its parts may then stand in this name.
    looked = named.select("kind", "digits", F.col("name").alias("b"), F.col("size").alias("own"), F.explode(near).alias("longer")) \
        .withColumn("size", F.col("own") + F.col("longer")).where("size >= 0").select("kind", "digits", "b", "own", "size", place) \
        .withColumn("length", (stop - start).cast("int")).withColumn("at", start.cast("int")) \
        .select("*", F.explode(near).alias("shift")).withColumn("at", F.col("at") + F.col("shift")).where("at >= 0 and at + length <= own") \
        .select("kind", "digits", "size", "part", "b", F.substr("b", F.col("at") + 1, F.col("length")).alias("piece")).distinct()
    return cut.join(looked, ["kind", "digits", "size", "part", "piece"]).where("a < b").select("kind", "a", "b").distinct() \
        .where(F.levenshtein("a", "b", max_edits) >= 0)


def duplicate_companies(suppliers: DataFrame, buyers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Codes of the same kind of company that are linked by equal or nearly equal names, in groups named by their smallest code."""
    rows = suppliers.select(F.lit("supplier").alias("kind"), F.col("Supplier_ID").alias("code"), F.col("Supplier_Name").alias("name")).union(
        buyers.select(F.lit("buyer"), "Buyer_ID", "Buyer_Name"))
    named = rows.where("code is not null and name is not null").select("kind", "code", plain_name(F.col("name")).alias("name")).distinct().checkpoint()
    # Codes and names are both nodes, told apart by their first field, so codes of one name need no pairs.
    code, name = (F.struct(F.lit(k).alias("type"), F.col("kind"), F.col(c).alias("text")) for k, c in enumerate(("code", "name")))
    pairs = alike_names(named.select("kind", "name").distinct(), max_edits)
    similar = pairs.select(*[F.struct(F.lit(1).alias("type"), F.col("kind"), F.col(c).alias("text")).alias(c) for c in ("a", "b")])
    groups = linked_groups(named.select(code.alias("a"), name.alias("b")).union(similar))
    members = groups.where("node.type = 0").select(
        F.col("node.kind").alias("company_type"), F.col("node.text").alias("company_id"), F.col("first.text").alias("group_id"))
    sizes = members.groupBy("company_type", "group_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return members.join(sizes, ["company_type", "group_id"]).select("company_type", "company_id", "group_id", "group_size")
