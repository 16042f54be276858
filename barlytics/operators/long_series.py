"""The trading rule on series too long for one task, split into time chunks.

The plain ledger windows run per series, so one series is one task.  That
suits daily and minute series, whose length is bounded by the calendar, but
a single very long series (a hot instrument's fine-grained bars over many
years) is better spread over tasks.  Here each series is cut into chunks (for
example UTC days) and every window runs per ``(series, chunk)``.  What a
chunk needs from the rest of its series comes from small per-chunk tables,
whose windows run over chunks, not bars:

- row counts of earlier chunks give the global bar ordinals;
- the last ``n - 1`` lows of earlier chunks (the halo) complete the rolling
  low of a chunk's first bars;
- the first bar of the next chunk is the fill of a chunk's last bar;
- exit and fillable-entry counts of earlier chunks, and the entry count at
  the latest earlier exit, continue episodes and cap ranks across chunks;
- the first exit fill of later chunks closes positions that no exit in
  their own chunk closes.

The result equals the plain window form exactly.  All bars are cached on
disk while the per-chunk tables are made from them, and a lost part is
computed again.  The few signal bars left are checkpointed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F

from barlytics.functions.strength import strength_trading
from barlytics.operators.ledger import price_trades
from barlytics.params import StrategyParams, DEFAULT_PARAMS
from barlytics.session import cut_lineage


def chunked_positions(bars: DataFrame, chunk: F.Column, params: StrategyParams = DEFAULT_PARAMS,
                      key: str = "symbol") -> DataFrame:
    """Admitted positions of the rule, computed per time chunk of each series.

    ``bars`` has ``key, ts, open, high, low, close`` with ``ts`` unique per
    series; ``chunk`` is a column that never decreases with ``ts`` within a
    series.  Returns the columns of ``admitted_positions``.
    """
    n = params.lookback
    keys = [key, "_chunk"]
    local = Window.partitionBy(*keys).orderBy("ts")
    local_run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_frame = local.rowsBetween(1 - n, Window.currentRow)
    local_later = Window.partitionBy(*keys).orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    chunks = Window.partitionBy(key).orderBy("_chunk")
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    later_chunks = Window.partitionBy(key).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)

    rows = bars.select(key, "ts", "open", "low", strength_trading().alias("strength"), chunk.alias("_chunk"))
    rows = rows.repartition(*keys)
    rows = rows.withColumns({
        "_li": (F.row_number().over(local) - 1).cast("long"),
        "_lcount": F.count("low").over(local_frame),
        "_lmin": F.min("low").over(local_frame),
        "_next": F.lead(F.struct("ts", "open")).over(local),
        "_from_end": F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("ts").desc())),
    })
    # The rows feed both the per-chunk table and the join back to it.
    every_bar = rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    # Per chunk: rows, first bar, and the last n - 1 lows in time order.
    tail = F.array_sort(F.collect_list(F.when(F.col("_from_end") < n, F.struct("ts", "low"))))
    first = F.min_by(F.struct("ts", "open"), "ts")
    per_chunk = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), first.alias("_first"),
                                        tail.alias("_tail"))
    halo_tails = F.flatten(F.collect_list(F.transform("_tail", lambda t: t["low"]))
                           .over(chunks.rowsBetween(1 - n if n > 1 else 0, -1)))
    per_chunk = per_chunk.select(
        *keys, "_rows",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.lead("_first").over(chunks).alias("_next_first"),
        (halo_tails if n > 1 else F.array().cast("array<double>")).alias("_halo"))

    rows = rows.join(per_chunk, keys)
    need = F.lit(n - 1) - F.col("_li")
    halo_part = F.slice("_halo", F.greatest(F.size("_halo") - need + 1, F.lit(1)), need)
    halo_ok = (F.size("_halo") >= need) & ~F.exists(halo_part, lambda x: x.isNull())
    rolling = (F.when(F.col("_li") >= n - 1, F.when(F.col("_lcount") == n, F.col("_lmin")))
               .when(halo_ok & (F.col("_lcount") == F.col("_li") + 1),
                     F.least(F.col("_lmin"), F.array_min(halo_part))))
    is_last = F.col("_li") == F.col("_rows") - 1
    fill_bar = F.when(is_last, F.col("_next_first")).otherwise(F.col("_next"))
    rows = rows.withColumns({
        "bar_index": F.col("_offset") + F.col("_li"),
        "signal_entry": F.coalesce((F.col("strength") < F.lit(params.entry_threshold))
                                   & (F.col("low") <= rolling), F.lit(False)),
        "signal_exit": F.coalesce(F.col("strength") > F.lit(params.exit_threshold), F.lit(False)),
        "fill": F.when(fill_bar.isNotNull(), F.struct(
            (F.col("_offset") + F.col("_li") + 1).alias("index"), fill_bar["ts"].alias("ts"),
            fill_bar["open"].alias("open"))),
    }).select(*keys, "ts", "bar_index", "signal_entry", "signal_exit", "fill")
    rows = rows.where(F.col("signal_entry") | F.col("signal_exit"))

    # Local running state of each chunk.
    fillable = (F.col("signal_entry") & F.col("fill").isNotNull()).cast("long")
    rows = rows.withColumn("_fillable", fillable).withColumns({
        "_lep": F.sum(F.col("signal_exit").cast("long")).over(local_run),
        "_lcum": F.sum("_fillable").over(local_run)})
    rows = rows.withColumns({
        "_lbase": F.last(F.when(F.col("signal_exit"), F.col("_lcum") - F.col("_fillable")),
                         ignorenulls=True).over(local_run),
        "_lexit": F.last(F.when(F.col("signal_exit"), F.col("fill")), ignorenulls=True).over(local_later)})
    rows = cut_lineage(rows)
    every_bar.unpersist()

    # Per chunk: exits, fillable entries, entry count at its last exit, first exit fill.
    state = rows.groupBy(*keys).agg(
        F.count_if("signal_exit").alias("_exits"), F.sum("_fillable").alias("_fills"),
        F.max_by(F.when(F.col("signal_exit"), F.col("_lcum") - F.col("_fillable")),
                 F.when(F.col("signal_exit"), F.col("ts"))).alias("_base_at_last_exit"),
        F.min_by(F.when(F.col("signal_exit"), F.col("fill")), F.when(F.col("signal_exit"), F.col("ts")))
        .alias("_first_exit_fill"))
    fills_before = F.coalesce(F.sum("_fills").over(before), F.lit(0))
    state = state.withColumn("_fills_before", fills_before)
    state = state.select(
        *keys, "_fills_before",
        F.coalesce(F.sum("_exits").over(before), F.lit(0)).alias("_exits_before"),
        F.last(F.when(F.col("_exits") > 0, F.col("_fills_before") + F.col("_base_at_last_exit")),
               ignorenulls=True).over(before).alias("_carried_base"),
        F.last(F.when(F.col("_exits") > 0, F.col("_first_exit_fill")), ignorenulls=True)
        .over(later_chunks).alias("_later_exit"))

    rows = rows.join(state, keys)
    cum = F.col("_fills_before") + F.col("_lcum")
    base = F.coalesce(F.col("_fills_before") + F.col("_lbase"), F.col("_carried_base"), F.lit(0))
    rank = F.when(F.col("_fillable") == 1, (cum - base).cast("int"))
    admitted = rank.isNotNull() if params.max_open is None else rank <= F.lit(params.max_open)
    exit_fill = F.coalesce(F.col("_lexit"), F.col("_later_exit"))
    out = rows.where(F.coalesce(admitted, F.lit(False)))
    return out.select(
        key, F.col("bar_index").alias("signal_index"), (F.col("_exits_before") + F.col("_lep")).alias("episode"),
        rank.alias("rank"), F.col("fill.index").alias("fill_index"), F.col("fill.ts").alias("fill_ts"),
        F.col("fill.open").alias("fill_open"), exit_fill["index"].alias("exit_index"),
        exit_fill["ts"].alias("exit_ts"), exit_fill["open"].alias("exit_open"))


def chunked_ledger(bars: DataFrame, chunk: F.Column, params: StrategyParams = DEFAULT_PARAMS,
                   key: str = "symbol") -> DataFrame:
    """Closed-trade ledger of the rule, computed per time chunk of each series."""
    return price_trades(chunked_positions(bars, chunk, params, key), params.point_value, (key,))
