"""How accounts move between wealth deciles from one year's end to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.time import period_year
from ledgerscope.operators.inequality import value_bucket
from ledgerscope.operators.wealth import positive_balances


def decile_floors(wealth: DataFrame) -> DataFrame:
    """Per week, the smallest balance of each decile that has one: ``period, floors`` with ``balance, decile``.

    The decile of a balance is 1 plus the tenths of holders with a strictly smaller one, so equal balances share it.
    Smaller balances are counted by ordered ranges first and then within one range, so no week is sorted in one task.
    """
    values = wealth.groupBy("period", "balance").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", value_bucket(F.col("balance").cast("double")))
    inside = Window.partitionBy("period", "bucket").orderBy("balance").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("period").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("period", "bucket").agg(F.sum("n").alias("in_bucket")).select(  # a few thousand rows a week
        "period", "bucket", F.coalesce(F.sum("in_bucket").over(lower), F.lit(0)).alias("offset"),
        F.sum("in_bucket").over(Window.partitionBy("period")).alias("holders"),
    )
    ranked = values.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(offsets, ["period", "bucket"])
    floors = ranked.groupBy("period", (F.expr("10 * (offset + inside) div holders") + 1).cast("int").alias("decile")).agg(F.min("balance").alias("balance"))
    return floors.groupBy("period").agg(F.array_sort(F.collect_list(F.struct("balance", "decile"))).alias("floors"))


def wealth_mobility(transfers: DataFrame) -> DataFrame:
    """Accounts per pair of years and of deciles: ``from_year, to_year, from_decile, to_decile, accounts``.

    A year is represented by its last observed week and compared with the next year that has one. Accounts without a
    positive balance have decile 0; those that have it in both years are left out.
    """
    weeks = transfers.select("period").distinct()
    year = period_year("period")
    last = weeks.groupBy(year.alias("year")).agg(F.max("period").alias("period"))
    years = last.withColumn("next_year", F.lead("year").over(Window.orderBy("year"))).withColumn(  # one row for each year
        "previous_year", F.lag("year").over(Window.orderBy("year"))
    )
    wealth = positive_balances(transfers, done=weeks.join(last, "period", "left_anti"))
    # At most ten floors for each year.
    ranked = wealth.join(F.broadcast(decile_floors(wealth)), "period").join(F.broadcast(years), "period").select(
        "id", "year", "next_year", "previous_year",
        F.array_max(F.transform(F.filter("floors", lambda f: f["balance"] <= F.col("balance")), lambda f: f["decile"])).alias("decile"),
    )
    none = F.lit(0)
    sides = F.explode(F.array(
        F.struct(F.col("year").alias("from_year"), F.col("next_year").alias("to_year"), F.col("decile").alias("from_decile"), none.alias("to_decile")),
        F.struct(F.col("previous_year").alias("from_year"), F.col("year").alias("to_year"), none.alias("from_decile"), F.col("decile").alias("to_decile")),
    ))
    moves = ranked.select("id", sides.alias("s")).select("id", "s.*").where("from_year IS NOT NULL AND to_year IS NOT NULL")
    pairs = moves.groupBy("from_year", "to_year", "id").agg(F.max("from_decile").alias("from_decile"), F.max("to_decile").alias("to_decile"))
    return pairs.groupBy("from_year", "to_year", "from_decile", "to_decile").agg(F.count(F.lit(1)).alias("accounts"))
