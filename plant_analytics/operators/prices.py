"""Booked costs of stock movements against the purchase prices in force.

The price in force changes on the days on which an item is bought. So prices are
carried forward over an item's days, of which there are at most as many as the
calendar has, and never over its movements: the main thread item, with a tenth of the
ledger, is no larger here than any other. Movements then find their price by item
and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plant_analytics.functions import clean_label, once_per_key, round_money
from plant_analytics.operators.inventory import posted
from plant_analytics.operators.suppliers import purchases_once

STOCK_MOVEMENT_PRICE_CHECK_SQL = """
WITH movement AS (
    SELECT DISTINCT Transaction_ID, Item_ID, Transaction_Date, Quantity, Unit_Cost_USD
    FROM inventory_transaction WHERE Transaction_Status = 'Posted'
), price AS (
    SELECT Item_ID, PO_Date AS price_date, arg_max(Unit_Cost_USD, Purchase_ID) AS price_usd FROM purchase_data
    WHERE Unit_Cost_USD IS NOT NULL AND lower(trim(Purchase_Status)) <> 'cancelled' GROUP BY ALL
)
SELECT m.*, price_usd, price_date,
       CAST(round(CAST(Quantity * (m.Unit_Cost_USD - price_usd) AS DECIMAL(38,8)), 2) AS DECIMAL(38,2)) AS value_gap_usd
FROM movement m ASOF LEFT JOIN price p ON m.Item_ID = p.Item_ID AND m.Transaction_Date >= p.price_date
"""


def prices_in_force(days: DataFrame, purchases: DataFrame) -> DataFrame:
    """``price_usd`` and ``price_date`` for each ``Item_ID`` and ``day`` of ``days``: the latest purchase up to that day.

    Cancelled purchases and those without a price do not count; of several on a date the greatest ``Purchase_ID`` does.
    """
    bought = purchases_once(purchases, ["Item_ID", "PO_Date", "Unit_Cost_USD", "Purchase_Status"]) \
        .where(F.col("Unit_Cost_USD").isNotNull() & (clean_label("Purchase_Status") != "cancelled")) \
        .groupBy("Item_ID", F.col("PO_Date").alias("day")).agg(F.max_by("Unit_Cost_USD", "Purchase_ID").alias("price_usd"))
    every = days.select("Item_ID", "day").distinct().join(bought, ["Item_ID", "day"], "full")
    before = Window.partitionBy("Item_ID").orderBy("day")
    return every.select(
        "Item_ID", "day", F.last("price_usd", True).over(before).alias("price_usd"),
        F.last(F.when(F.col("price_usd").isNotNull(), F.col("day")), True).over(before).alias("price_date"))


def stock_movement_price_check(txns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every posted movement with the purchase price then in force and what the difference is worth."""
    moves = once_per_key(posted(txns), ["Transaction_ID"], ["Item_ID", "Transaction_Date", "Quantity", "Unit_Cost_USD"])
    prices = prices_in_force(moves.select("Item_ID", F.col("Transaction_Date").alias("day")), purchases) \
        .withColumnRenamed("day", "Transaction_Date")
    gap = F.col("Quantity") * (F.col("Unit_Cost_USD") - F.col("price_usd"))
    return moves.join(prices, ["Item_ID", "Transaction_Date"], "left").select(
        "Transaction_ID", "Item_ID", "Transaction_Date", "Quantity", "Unit_Cost_USD", "price_usd", "price_date",
        round_money(gap).alias("value_gap_usd"))
