"""Ordered scans over long recordings without putting a recording in one task.

A recording may hold a large share of all rows, so no operator here uses a
window partitioned by the recording alone.  Rows are grouped into blocks that
follow the sample order (time buckets for raw samples, fixed runs of ranks for
kept samples).  Windows run inside ``(keys, block)`` groups, whose size is
bounded, and the few facts that cross a block boundary are carried by small
per-block tables:

* running totals add the totals of all earlier blocks (a prefix sum over the
  block table, one row per block);
* "next match" lookups take the first match of all later blocks;
* per-recording aggregates are spread over the recording's blocks and joined
  on ``(keys, block)``, the partitioning the rows already have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# rows that one task sorts and ranks at a time; each needs about 1 kB of its memory
ROWS_PER_TASK = 250_000


def deal(df: DataFrame, by: Sequence[str], rows: int) -> DataFrame:
    """Shuffle ``df`` by the columns ``by`` into tasks of bounded size.

    ``rows`` is about the number of rows of ``df``.  The number of tasks grows with
    it, as a fixed one would leave each task with ever more rows to hold.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *by)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str | Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` in ``order`` within ``keys``.

    ``block`` must be non-decreasing along ``order`` within ``keys``.  The sum
    inside a block is a window over ``(keys, block)``; the sum of all earlier
    blocks comes from a prefix sum over one row per block.
    """
    keys = list(keys)
    part = [*keys, block]
    local_w = Window.partitionBy(*part).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_value = df.withColumn("_rt_v", value.cast("long"))
    local = with_value.withColumn("_rt_local", F.sum("_rt_v").over(local_w))
    totals = with_value.groupBy(*part).agg(F.sum("_rt_v").alias("_rt_tot"))
    prefix_w = Window.partitionBy(*keys).orderBy(block).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *part, F.coalesce(F.sum("_rt_tot").over(prefix_w), F.lit(0)).alias("_rt_off")
    )
    return (
        local.join(offsets, part)
        .withColumn(name, F.col("_rt_off") + F.col("_rt_local"))
        .drop("_rt_v", "_rt_local", "_rt_off")
    )


def next_match(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the first non-null ``value`` at or after each row in ``order``.

    The scan runs backwards inside each block (a running minimum over a
    descending order, which is linear) and falls back to the first match of
    the later blocks of the same keys.
    """
    keys = list(keys)
    part = [*keys, block]
    order_struct = F.struct(*[F.col(c) for c in order])
    candidate = F.when(value.isNotNull(), F.struct(order_struct.alias("o"), value.alias("v")))
    back_w = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_cand = df.withColumn("_nm_c", candidate)
    local = with_cand.withColumn("_nm_local", F.min("_nm_c").over(back_w))
    firsts = with_cand.groupBy(*part).agg(F.min("_nm_c").alias("_nm_first"))
    later_w = Window.partitionBy(*keys).orderBy(F.col(block).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later = firsts.select(*part, F.min("_nm_first").over(later_w).alias("_nm_later"))
    return (
        local.join(later, part)
        .withColumn(name, F.coalesce(F.col("_nm_local"), F.col("_nm_later")).getField("v"))
        .drop("_nm_c", "_nm_local", "_nm_later")
    )


def spread_to_blocks(
    df: DataFrame, keys: Sequence[str], block: str, per_key: DataFrame, rows: int | None = None
) -> DataFrame:
    """Join a table with one row per ``keys`` onto block-grouped rows.

    The per-key table is first joined to the distinct ``(keys, block)`` pairs
    of ``df`` (a small table), so the join with the rows themselves is on
    ``(keys, block)``: a recording holding many blocks is spread over many
    tasks instead of landing in one.  With ``rows``, the size of ``df``, those
    tasks are of bounded size (see :func:`deal`).
    """
    keys = list(keys)
    part = [*keys, block]
    pairs = df.select(*part).distinct()
    spread = pairs.join(per_key, keys)
    if rows is not None:
        # both sides, or the join would deal the rows anew by the partitions of the small one
        df, spread = (deal(side, part, rows) for side in (df, spread))
    return df.join(spread, part)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    columns: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the row before in ``order``.

    Inside a block this is ``lag``; the first row of a block takes the last
    row of the nearest earlier non-empty block, found in the block table.
    The first row of all gets nulls.
    """
    keys = list(keys)
    part = [*keys, block]
    w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])
    order_struct = F.struct(*[F.col(c) for c in order])
    last = df.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), order_struct).alias("_pr_last")
    )
    carry = last.select(
        *part,
        F.lag("_pr_last").over(Window.partitionBy(*keys).orderBy(block)).alias("_pr_carry"),
    )
    lagged = df.withColumns(
        {f"{prefix}{c}": F.lag(c).over(w) for c in columns}
        | {"_pr_first": F.row_number().over(w) == 1}
    )
    out = lagged.join(carry, part)
    return out.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_pr_first"), F.col("_pr_carry").getField(c)).otherwise(
                F.col(f"{prefix}{c}")
            )
            for c in columns
        }
    ).drop("_pr_first", "_pr_carry")


def latest_before(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], block: str, tie: Sequence[str], value: str
) -> DataFrame:
    """Add ``value`` to ``rows``: that of the latest event of the same keys at or before ``ts``.

    Rows before the first event of their keys or after the last have none.  Both
    sides carry ``keys``, ``block`` and ``ts``; the two may run at any rate.  Of
    events at the same time, the greatest by ``tie`` counts.  Inside a block, rows
    and events are read in one order; a row before the block's first event takes
    the last event of the nearest earlier block that has one.
    """
    keys = list(keys)
    part = [*keys, block]
    held = events.select(*part, "ts", *[F.col(c).alias(f"_lb_{c}") for c in tie], F.struct(value).alias("_lb_v"))
    both = rows.withColumn("_lb_row", F.lit(True)).unionByName(held, allowMissingColumns=True)
    # an event comes before the rows at its own time
    ordered = [F.col("ts"), F.col("_lb_row").isNotNull(), *[F.col(f"_lb_{c}") for c in tie]]
    up_to = Window.partitionBy(*part).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("_lb_here", F.last("_lb_v", ignorenulls=True).over(up_to))
    at = F.when(F.col("_lb_v").isNotNull(), F.struct("ts", *[f"_lb_{c}" for c in tie]))
    last = both.groupBy(*part).agg(F.max_by("_lb_v", at).alias("_lb_last"), F.max(at)["ts"].alias("_lb_ts"))
    in_order = Window.partitionBy(*keys).orderBy(block)
    earlier, all_blocks = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    carried = last.select(
        *part, F.last("_lb_last", ignorenulls=True).over(earlier).alias("_lb_carry"), F.max("_lb_ts").over(all_blocks).alias("_lb_end")
    )
    found = both.filter("_lb_row").join(carried, part)
    latest = F.when(F.col("ts") <= F.col("_lb_end"), F.coalesce("_lb_here", "_lb_carry")[value])
    return found.withColumn(value, latest).drop(*[c for c in found.columns if c.startswith("_lb_")])


def with_neighbours(df: DataFrame, block: str, width_s: int, before_s: int, after_s: int = 0) -> DataFrame:
    """Time blocks that also hold their surroundings, so that windows of bounded time need no other block.

    Each block of ``width_s`` seconds gets copies of the rows up to ``before_s``
    before it and ``after_s`` after it.  ``own`` is false for these copies;
    drop them once the windows are computed.
    """
    from pulseframe.functions.columns import epoch_seconds

    at = epoch_seconds("ts")
    needed = F.sequence(F.floor((at - after_s) / width_s).cast("long"), F.floor((at + before_s) / width_s).cast("long"))
    copies = df.withColumn("_wn_home", F.col(block)).withColumn(block, F.explode(needed))
    return copies.withColumn("own", F.col("_wn_home") == F.col(block)).drop("_wn_home")


def interval_buckets(start: Column, end: Column, width_s: int) -> Column:
    """Array of the time buckets an interval ``[start, end]`` touches."""
    from pulseframe.functions.columns import epoch_seconds

    lo = F.floor(epoch_seconds(start) / F.lit(width_s)).cast("long")
    hi = F.floor(epoch_seconds(end) / F.lit(width_s)).cast("long")
    return F.sequence(lo, hi)
