"""Sensor spike removal.

* :func:`despike_points` drops single points far from the mean of two close
  neighbours, judged against the original neighbours in stored order.
* :func:`despike_blocks` finds runs where a sensor jumps to a false level and
  jumps back. Candidate blocks are found per row with bounded look-ahead; the
  greedy, non-overlapping choice among them is a fold over small clusters of
  overlapping candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import epoch_seconds
from gaugeflow.operators.ordered import carry_last, neighbours, with_context


def despike_points(rows: DataFrame, keys, order: str = "row_id", value_col: str = "percent",
                   threshold: float = 15.0, neighbour_tol: float = 5.0, chunk: Column | None = None,
                   flag_only: bool = False) -> DataFrame:
    """Drop a row with both neighbours when ``|v - (prev + next) / 2| > threshold``
    and ``|prev - next| < neighbour_tol``. One pass over the original
    neighbours; times are not checked; first and last rows stay.

    With ``flag_only`` every row is kept and ``spike`` tells which would go.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ch = chunk if chunk is not None else F.shiftright(F.col(order).cast("long"), 20)
    n = neighbours(rows, keys, [order], [value_col], chunk=ch)
    p, q, v = F.col("prev_" + value_col), F.col("next_" + value_col), F.col(value_col)
    spike = (F.col("prev_" + order).isNotNull() & F.col("next_" + order).isNotNull()
             & (F.abs(v - (p + q) / 2) > threshold) & (F.abs(p - q) < neighbour_tol))
    n = n.withColumn("spike", F.coalesce(spike, F.lit(False)))
    n = n.drop("prev_" + order, "next_" + order, "prev_" + value_col, "next_" + value_col)
    return n if flag_only else n.where(~F.col("spike")).drop("spike")


def _block_candidates(series: DataFrame, key: str, value_col: str, jump: float, max_block_s: float,
                      return_tol: float, max_step_s: float) -> DataFrame:
    """Rows that open a block, with the time of the row that closes it.

    A row i opens a candidate when the step to i+1 takes at most ``max_step``
    and changes the value by more than ``jump``. The close is the first k >= i+2
    whose step from k-1 exceeds ``jump`` in the opposite direction with v[k]
    within ``return_tol`` of v[i]; the search stops when t[k] - t[i+1] exceeds
    ``max_block`` or a step exceeds ``max_step``. Look-ahead rows are found by
    a bucketed equi-join, as they lie within max_step + max_block of t[i].
    """
    pts = series.select(key, "ts", value_col)
    nb = neighbours(pts, [key], ["ts"], [value_col], want_prev=False)
    t0, t1 = epoch_seconds("ts"), epoch_seconds("next_ts")
    rise = F.col("next_" + value_col) - F.col(value_col)
    cands = nb.where(F.col("next_ts").isNotNull() & (t1 - t0 <= max_step_s) & (F.abs(rise) > jump)).select(
        key, F.col("ts").alias("t0"), F.col(value_col).alias("v0"), F.col("next_ts").alias("t1"),
        F.col("next_" + value_col).alias("v1"), rise.alias("rise"))
    horizon = max_step_s + max_block_s
    bucket = 3600.0
    c_b = cands.withColumn("_b", F.explode(F.sequence(
        F.floor(epoch_seconds("t0") / bucket).cast("long"),
        F.floor((epoch_seconds("t0") + horizon) / bucket).cast("long"))))
    p_b = pts.select(key, F.col("ts").alias("tk"), F.col(value_col).alias("vk"),
                     F.floor(epoch_seconds("ts") / bucket).cast("long").alias("_b"))
    ahead = (
        c_b.join(p_b, [key, "_b"])
        .where((F.col("tk") > F.col("t1")) & (epoch_seconds("tk") - epoch_seconds("t0") <= horizon))
        .groupBy(key, "t0", "v0", "t1", "v1", "rise")
        .agg(F.array_sort(F.collect_list(F.struct(epoch_seconds("tk").alias("s"), F.col("vk").alias("v"),
                                                  F.col("tk").alias("t")))).alias("ahead"))
    )
    s1 = epoch_seconds("t1")
    init = F.struct(s1.alias("ps"), F.col("v1").alias("pv"), F.lit(0).alias("st"),
                    F.lit(None).cast("timestamp").alias("tk"))

    def step(acc, e):
        back = e["v"] - acc["pv"]
        broken = (e["s"] - s1 > max_block_s) | (e["s"] - acc["ps"] > max_step_s)
        closes = (F.abs(back) > jump) & (back * F.col("rise") < 0) & (F.abs(e["v"] - F.col("v0")) <= return_tol)
        return (
            F.when(acc["st"] != 0, acc)
            .when(broken, F.struct(acc["ps"].alias("ps"), acc["pv"].alias("pv"), F.lit(2).alias("st"),
                                   F.lit(None).cast("timestamp").alias("tk")))
            .when(closes, F.struct(e["s"].alias("ps"), e["v"].alias("pv"), F.lit(1).alias("st"),
                                   e["t"].alias("tk")))
            .otherwise(F.struct(e["s"].alias("ps"), e["v"].alias("pv"), F.lit(0).alias("st"),
                                F.lit(None).cast("timestamp").alias("tk")))
        )

    scanned = ahead.withColumn("_scan", F.aggregate("ahead", init, step))
    return scanned.where(F.col("_scan.st") == 1).select(key, "t0", F.col("_scan.tk").alias("tk"))


def _accept_greedy(cands: DataFrame, key: str, max_span_s: float, chunk_seconds: int = 7 * 86400) -> DataFrame:
    """Scan candidates by opening time and accept one when it opens at or after
    the close of the last accepted one.

    A candidate whose opening is at or after every earlier close starts a new
    cluster; clusters never interact, so the fold runs per cluster. Earlier
    candidates can only reach ``max_span_s`` ahead, which bounds the look-back.
    """
    ctx = with_context(cands, "t0", chunk_seconds, before_seconds=max_span_s)
    w = (Window.partitionBy(key, "_ctx_chunk").orderBy(F.unix_seconds("t0"))
         .rangeBetween(-int(max_span_s), -1))
    prev_close = F.max(epoch_seconds("tk")).over(w)
    c = ctx.withColumn("_pc", prev_close).where("_ctx_home").drop("_ctx_chunk", "_ctx_home")
    c = c.withColumn("_open", F.when(F.col("_pc").isNull() | (epoch_seconds("t0") >= F.col("_pc")), F.col("t0")))
    c = carry_last(c, [key], ["t0"], "_open", "_cluster")
    clusters = c.groupBy(key, "_cluster").agg(F.array_sort(F.collect_list(F.struct("t0", "tk"))).alias("_c"))
    init = F.struct(F.lit(None).cast("timestamp").alias("last"),
                    F.array().cast("array<struct<t0:timestamp,tk:timestamp>>").alias("acc"))

    def fold(acc, e):
        take = acc["last"].isNull() | (e["t0"] >= acc["last"])
        return F.when(take, F.struct(e["tk"].alias("last"), F.concat(acc["acc"], F.array(e)).alias("acc"))) \
            .otherwise(acc)

    picked = clusters.select(key, F.explode(F.aggregate("_c", init, fold)["acc"]).alias("_a"))
    return picked.select(key, F.col("_a.t0").alias("t0"), F.col("_a.tk").alias("tk"))


def despike_blocks(series: DataFrame, key: str = "sensor", value_col: str = "percent", jump: float = 30.0,
                   max_block_minutes: float = 60.0, return_tol: float = 12.0, max_step_minutes: float = 10.0,
                   only_after=None) -> DataFrame:
    """The points removed as false-level blocks: (key, ts, value).

    ``series`` holds one point per (key, ts). Rows strictly between an accepted
    block's opening and closing rows are removed, and only those at or after
    ``only_after`` (a timestamp column or literal) when it is given.
    """
    max_block_s, max_step_s = max_block_minutes * 60.0, max_step_minutes * 60.0
    cands = _block_candidates(series, key, value_col, jump, max_block_s, return_tol, max_step_s)
    blocks = _accept_greedy(cands, key, max_step_s + max_block_s)
    bucket = 3600.0
    b_b = blocks.withColumn("_b", F.explode(F.sequence(
        F.floor(epoch_seconds("t0") / bucket).cast("long"), F.floor(epoch_seconds("tk") / bucket).cast("long"))))
    p_b = series.select(key, "ts", value_col, F.floor(epoch_seconds("ts") / bucket).cast("long").alias("_b"))
    removed = (
        p_b.join(b_b, [key, "_b"])
        .where((F.col("ts") > F.col("t0")) & (F.col("ts") < F.col("tk")))
        .select(key, "ts", value_col)
    )
    if only_after is not None:
        oa = only_after if isinstance(only_after, Column) else F.lit(only_after).cast("timestamp")
        removed = removed.where(F.col("ts") >= oa)
    return removed


def remove_blocks(series: DataFrame, removed: DataFrame, key: str = "sensor") -> DataFrame:
    """The series without the removed block points."""
    return series.join(removed.select(key, "ts"), [key, "ts"], "left_anti")
