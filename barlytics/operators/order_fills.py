"""Fill orders from the trade prints that followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _first_units(prints: DataFrame, units: int, *keys) -> DataFrame:
    """Per group, only the prints that begin before its first ``units`` units are traded."""
    before = Window.partitionBy(*keys).orderBy("ts", "trade_id").rowsBetween(Window.unboundedPreceding, -1)
    return prints.withColumn("_before", F.coalesce(F.sum("size").over(before), F.lit(0))).where(F.col("_before") < units)


def fill_day_orders(prints: DataFrame, orders: DataFrame, units: int = 100) -> DataFrame:
    """``orders`` with ``filled_units``, ``fill_price`` and ``filled_at``.

    An order for ``units`` is placed at the start of its ``day`` and takes its
    symbol's prints from then on, each giving at most its size, if need be on
    later days.  Orders don't compete, and prints without a size above 0 give
    nothing.

    No order needs more of a day than its first ``units`` units.  Those are
    kept, first per hour, so that a busy symbol spreads out, then per day.
    Laid end to end over the days, an order is the next ``units`` units from
    the start of its day: they lie in two neighbouring buckets of that width,
    and an equality join finds them.
    """
    sized = prints.where("size > 0").select("symbol", F.to_date("ts").alias("day"), "ts", "trade_id", "price", "size")
    kept = _first_units(_first_units(sized, units, "symbol", "day", F.hour("ts")), units, "symbol", "day")
    kept = kept.withColumn("size", F.least("size", units - F.col("_before")))
    wanted = orders.select("symbol", "day").distinct()
    # One line of days and prints per symbol; an order's day comes before that day's prints.
    line = Window.partitionBy("symbol").orderBy("day", F.col("ts").asc_nulls_first(), "trade_id").rowsBetween(Window.unboundedPreceding, -1)
    lined = kept.unionByName(wanted, allowMissingColumns=True).withColumn("_from", F.coalesce(F.sum("size").over(line), F.lit(0)))
    bucket = F.floor(F.col("_from") / units)
    starts = lined.where("ts IS NULL").select("symbol", "day", F.col("_from").alias("_start"),
                                              F.explode(F.array(bucket, bucket + 1)).alias("_bucket"))
    pieces = lined.where("ts IS NOT NULL").select("symbol", bucket.alias("_bucket"), "_from", "ts", "price", "size")
    taken = F.least(F.col("size"), F.col("_start") + units - F.col("_from"))
    fills = starts.join(pieces, ["symbol", "_bucket"]).where((F.col("_from") >= F.col("_start")) & (taken > 0)) \
        .groupBy("symbol", "day").agg(F.sum(taken).alias("filled_units"), (F.sum(taken * F.col("price")) / F.sum(taken)).alias("fill_price"),
                                      F.max("ts").alias("filled_at"))
    return orders.join(fills, ["symbol", "day"], "left").fillna(0, ["filled_units"])
