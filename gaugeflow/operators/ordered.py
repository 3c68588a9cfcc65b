"""Ordered scans that do not put a whole series into one task.

A plain window ``partitionBy(series).orderBy(ts)`` sends every row of a series
to one task; a series holding a third of all rows would then run on one core.
The helpers here split each series into time chunks, run the window per
(series, chunk), and repair the chunk edges from a small per-chunk table:

* :func:`neighbours` - previous and next row (``lag``/``lead``) across chunks.
* :func:`carry_last` / :func:`carry_next` - last non-NULL value at or before a
  row (and first at or after), the building block of gaps-and-islands.
* :func:`with_context` - copy the rows a bounded frame needs from neighbouring
  chunks, for sliding windows such as a 24 h median or a 6.5 h range maximum.
* :func:`nearest_within` - as-of join within a tolerance on both sides, as a
  bucketed equi-join instead of a window over the whole series.
* :func:`exact_percentiles` - percentiles of groups that no task holds whole.

All of them are exact; the chunk length only trades parallelism against the
size of the per-chunk edge table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import col_of, epoch_seconds
from gaugeflow.session import materialize

DAY = 86_400
WEEK = 7 * DAY


def _as_list(x) -> list:
    if x is None:
        return []
    if isinstance(x, (list, tuple)):
        return list(x)
    return [x]


def chunk_of(ts, chunk_seconds: int) -> Column:
    """The chunk number of a time column (an instant or a local time)."""
    return F.floor(epoch_seconds(ts) / F.lit(chunk_seconds)).cast("long")


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    cols: Sequence[str],
    chunk: Column | None = None,
    chunk_seconds: int = WEEK,
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
    want_prev: bool = True,
    want_next: bool = True,
) -> DataFrame:
    """Add the previous and next row's ``order`` and ``cols`` per key.

    ``order`` must be unique within a key (add a tie-breaker column). The first
    order column sets the chunk unless ``chunk`` gives another monotone bucket.
    """
    keys, order, cols = _as_list(keys), _as_list(order), _as_list(cols)
    fields = order + [c for c in cols if c not in order]
    b = "_nb_chunk"
    base = df.withColumn(b, chunk if chunk is not None else chunk_of(order[0], chunk_seconds))
    s = F.struct(*[F.col(c) for c in fields])
    w = Window.partitionBy(*keys, b).orderBy(*order)
    d = base
    if want_prev:
        d = d.withColumn("_nb_p", F.lag(s).over(w))
    if want_next:
        d = d.withColumn("_nb_n", F.lead(s).over(w))
    edges = base.groupBy(*keys, b).agg(F.max(s).alias("_nb_last"), F.min(s).alias("_nb_first"))
    wc = Window.partitionBy(*keys).orderBy(b)
    edges = edges.select(
        *keys, b,
        F.lag("_nb_last").over(wc).alias("_nb_cp"),
        F.lead("_nb_first").over(wc).alias("_nb_cn"),
    )
    # A merge join: both sides are in order, and edges grow with the series, too many for the driver to hand out.
    d = d.join(edges.hint("merge"), [*keys, b], "left")
    out = []
    if want_prev:
        d = d.withColumn("_nb_p", F.coalesce("_nb_p", "_nb_cp"))
        out += [F.col("_nb_p")[c].alias(prev_prefix + c) for c in fields]
    if want_next:
        d = d.withColumn("_nb_n", F.coalesce("_nb_n", "_nb_cn"))
        out += [F.col("_nb_n")[c].alias(next_prefix + c) for c in fields]
    return d.select(*[F.col(c) for c in df.columns], *out)


def _carry(df, keys, order, value, out, chunk, chunk_seconds, forward: bool) -> DataFrame:
    keys, order = _as_list(keys), _as_list(order)
    v = col_of(value)
    b = "_cy_chunk"
    base = df.withColumn(b, chunk if chunk is not None else chunk_of(order[0], chunk_seconds))
    ordered = [F.col(c) for c in order]
    if forward:
        w = Window.partitionBy(*keys, b).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
        local = F.last(v, ignorenulls=True).over(w)
        per_chunk = F.max(F.when(v.isNotNull(), F.struct(*ordered, v.alias("_v"))))
        wc = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        carry_fn = F.last
    else:
        w = Window.partitionBy(*keys, b).orderBy(*ordered).rowsBetween(0, Window.unboundedFollowing)
        local = F.first(v, ignorenulls=True).over(w)
        per_chunk = F.min(F.when(v.isNotNull(), F.struct(*ordered, v.alias("_v"))))
        wc = Window.partitionBy(*keys).orderBy(b).rowsBetween(1, Window.unboundedFollowing)
        carry_fn = F.first
    d = base.withColumn("_cy_local", local)
    edges = base.groupBy(*keys, b).agg(per_chunk.alias("_cy_edge"))
    edges = edges.select(*keys, b, carry_fn(F.col("_cy_edge")["_v"], ignorenulls=True).over(wc).alias("_cy_carry"))
    d = d.join(edges.hint("merge"), [*keys, b], "left")
    return d.withColumn(out, F.coalesce("_cy_local", "_cy_carry")).drop(b, "_cy_local", "_cy_carry")


def carry_last(df: DataFrame, keys, order, value, out: str, chunk: Column | None = None,
               chunk_seconds: int = WEEK) -> DataFrame:
    """Last non-NULL ``value`` at or before each row, per key, in ``order``."""
    return _carry(df, keys, order, value, out, chunk, chunk_seconds, forward=True)


def carry_next(df: DataFrame, keys, order, value, out: str, chunk: Column | None = None,
               chunk_seconds: int = WEEK) -> DataFrame:
    """First non-NULL ``value`` at or after each row, per key, in ``order``."""
    return _carry(df, keys, order, value, out, chunk, chunk_seconds, forward=False)


def with_context(df: DataFrame, ts: str, chunk_seconds: int, before_seconds: float = 0,
                 after_seconds: float = 0, chunk_col: str = "_ctx_chunk", home_col: str = "_ctx_home") -> DataFrame:
    """Copy each row into every chunk whose frames reach it.

    A window partitioned by (key, ``chunk_col``) with a frame of at most
    ``before_seconds`` back and ``after_seconds`` ahead then sees every row it
    needs; keep the result rows where ``home_col`` is true.
    """
    s = epoch_seconds(ts)
    lo = F.floor((s - F.lit(after_seconds)) / F.lit(chunk_seconds)).cast("long")
    hi = F.floor((s + F.lit(before_seconds)) / F.lit(chunk_seconds)).cast("long")
    home = F.floor(s / F.lit(chunk_seconds)).cast("long")
    return (
        df.withColumn(chunk_col, F.explode(F.sequence(lo, hi)))
        .withColumn(home_col, F.col(chunk_col) == home)
    )


def nearest_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_t: str,
    right_t: str,
    tol_seconds: float,
    right_cols: Sequence[str],
    prefer_later: bool = True,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """As-of join in both directions within ``tol_seconds`` (inclusive).

    ``left`` must be unique on ``keys + [left_t]``. An exact time wins, then the
    smallest distance; at equal distance the later right row wins (or the
    earlier with ``prefer_later=False``). Unmatched left rows keep NULLs.
    Right rows are copied into the neighbouring time buckets they can reach,
    so this is an equi-join on (keys, bucket) and never a window over a key.
    """
    keys, right_cols = _as_list(keys), _as_list(right_cols)
    bsec = bucket_seconds or max(int(tol_seconds) * 8, 3600)
    ls = epoch_seconds(left_t)
    rs = epoch_seconds(right_t)
    l_b = left.select(*keys, left_t, F.floor(ls / bsec).cast("long").alias("_nw_b"))
    r_b = right.select(
        *keys, F.col(right_t).alias("_nw_rt"), *[F.col(c).alias("_nw_" + c) for c in right_cols],
        F.explode(F.sequence(F.floor((rs - tol_seconds) / bsec).cast("long"),
                             F.floor((rs + tol_seconds) / bsec).cast("long"))).alias("_nw_b"),
    )
    dist = F.abs(epoch_seconds(left_t) - epoch_seconds("_nw_rt"))
    tie = -epoch_seconds("_nw_rt") if prefer_later else epoch_seconds("_nw_rt")
    best = (
        l_b.join(r_b, [*keys, "_nw_b"])
        .where(dist <= F.lit(tol_seconds))
        .groupBy(*keys, left_t)
        .agg(F.min(F.struct(dist.alias("d"), tie.alias("t"), F.col("_nw_rt").alias(right_t),
                            *[F.col("_nw_" + c).alias(c) for c in right_cols])).alias("_nw_m"))
    )
    matched_t = "matched_" + right_t if right_t == left_t else right_t
    best = best.select(*keys, left_t, F.col("_nw_m")[right_t].alias(matched_t),
                       *[F.col("_nw_m")[c].alias(c) for c in right_cols])
    return left.join(best, [*keys, left_t], "left")


def exact_percentiles(values: DataFrame, keys: Sequence[str], value_col: str, wanted: Sequence[float],
                      width: float) -> DataFrame:
    """Percentiles with linear interpolation of groups of any size: keys, ``n`` and the array ``percentiles``.

    Equal values are counted first. The counts are added up over bands of ``width``, and only the bands in which
    a wanted rank lies are put in order, so no task holds the values of a whole group. NULL values don't count.
    """
    keys, value = list(keys), F.col(value_col)
    counts = values.where(value.isNotNull()).groupBy(*keys, value.alias("_v")).agg(F.count("*").alias("_c"))
    counts = materialize(counts.withColumn("_band", F.floor(F.col("_v") / width)))
    group = Window.partitionBy(*keys)
    bands = counts.groupBy(*keys, "_band").agg(F.sum("_c").alias("_in")).select(
        "*", F.sum("_in").over(group).alias("n"), F.sum("_in").over(group.orderBy("_band")).alias("_upto"))
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in wanted]
    ranks = [rank for at in places for rank in (F.floor(at), F.ceil(at))]
    hit = F.exists(F.array(*ranks), lambda r: (r >= F.col("_upto") - F.col("_in")) & (r < F.col("_upto")))
    bands = bands.where(hit).select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_band").alias("_at"), "n",
                                    (F.col("_upto") - F.col("_in")).alias("_before"))
    same = F.col("_band") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys, "_band").orderBy("_v"))
    found = counts.join(bands, same).withColumn("_upto", upto).groupBy(*keys, "n").agg(
        *[F.min(F.when(F.col("_upto") > rank, F.col("_v"))).alias(f"_r{i}") for i, rank in enumerate(ranks)])
    results = []
    for i, at in enumerate(places):
        low, high = F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}")
        results.append(F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high))
    return found.select(*keys, "n", F.array(*results).alias("percentiles"))
