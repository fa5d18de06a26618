"""Measures that count time instead of samples: one common sampling rate, and desaturations per hour.

Both look back over a bounded span, so each time block carries copies of the
rows just before it (see :func:`pulseframe.operators.blocks.with_neighbours`)
and no other step crosses blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.functions.columns import epoch_micros, seconds_between, truncate
from pulseframe.operators.blocks import with_neighbours
from pulseframe.operators.clean import time_block

KEY = "recording_id"


def even_rate_vitals(valid: DataFrame, cfg: WorkloadConfig = DEFAULT, slot_s: int = 10, longest_gap_s: int = 120) -> DataFrame:
    """Every recording at one row per ``slot_s`` seconds.

    A slot holds the means of its samples.  Empty slots between two measured
    ones that start at most ``longest_gap_s`` apart lie on the straight line
    between them and count 0 samples; longer gaps stay empty.
    """
    slots = valid.groupBy(KEY, truncate("ts", f"{slot_s} seconds").alias("ts")).agg(
        F.avg("spo2").alias("spo2"), F.avg("pulse_rate").alias("pulse_rate"), F.count(F.lit(1)).alias("samples")
    )
    near = with_neighbours(slots.withColumn("tblock", time_block("ts", cfg)), "tblock", cfg.time_block_s, longest_gap_s)
    in_order = Window.partitionBy(KEY, "tblock").orderBy("ts")
    before = {f"prev_{c}": F.lag(c).over(in_order) for c in ("ts", "spo2", "pulse_rate")}
    steps = near.withColumns(before).filter("own").withColumn("gap", seconds_between("prev_ts", "ts"))
    steps = steps.withColumn("steps", F.when(F.col("gap") <= longest_gap_s, (F.col("gap") / slot_s).cast("int")).otherwise(1))
    filled = steps.withColumn("step", F.explode(F.sequence(F.lit(1), "steps")))
    measured = F.col("step") == F.col("steps")

    def on_line(c: str):
        line = F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * F.col("step") / F.col("steps")
        return F.when(measured, F.col(c)).otherwise(line).alias(c)

    return filled.select(
        KEY,
        (F.col("ts") - F.make_dt_interval(secs=(F.col("steps") - F.col("step")) * slot_s)).alias("slot_ts"),
        on_line("spo2"),
        on_line("pulse_rate"),
        F.when(measured, F.col("samples")).otherwise(0).alias("samples"),
    )


def oxygen_desaturation_index(
    valid: DataFrame, cfg: WorkloadConfig = DEFAULT, baseline_s: int = 120, fall: float = 4.0, low_spo2: float = 90.0
) -> DataFrame:
    """Desaturations per recorded hour, and the share of time with SpO2 below ``low_spo2``.

    A sample is low if it lies ``fall`` or more under the mean of the
    ``baseline_s`` seconds before it; a run of low samples is one desaturation.
    Distances of more than ``baseline_s`` aren't recorded time, and a sample
    behind one has no baseline.  So a sample depends on the one before only
    within that time, and on that one's baseline: twice the span in all.
    """
    span = baseline_s * 1_000_000
    rows = valid.select(KEY, "tblock", "sample_id", "ts", "spo2", epoch_micros("ts").alias("at"))
    # sorted once for both windows
    near = (
        with_neighbours(rows, "tblock", cfg.time_block_s, 2 * baseline_s)
        .repartition(KEY, "tblock")
        .sortWithinPartitions(KEY, "tblock", "at", "sample_id")
    )
    block = Window.partitionBy(KEY, "tblock")
    baseline = F.avg("spo2").over(block.orderBy("at").rangeBetween(-span, -1))
    marked = near.withColumn("low", F.coalesce(F.round(baseline - F.col("spo2"), 6) >= fall, F.lit(False)))
    in_order = block.orderBy("at", "sample_id")
    steps = marked.withColumns({f"prev_{c}": F.lag(c).over(in_order) for c in ("at", "spo2", "low")}).filter("own")
    distance = F.col("at") - F.col("prev_at")
    recorded = F.when(distance <= span, distance).otherwise(0)
    totals = steps.groupBy(KEY).agg(
        F.sum(recorded).alias("time"),
        F.sum(F.when(F.col("prev_spo2") < low_spo2, recorded).otherwise(0)).alias("low_time"),
        F.count_if(F.col("low") & ~F.coalesce("prev_low", F.lit(False))).alias("desaturations"),
    )
    hours = F.col("time") / F.lit(3_600_000_000.0)
    return totals.select(
        KEY,
        hours.alias("hours"),
        "desaturations",
        F.try_divide(F.col("desaturations").cast("double"), hours).alias("odi"),
        F.try_divide(F.col("low_time").cast("double"), F.col("time")).alias("share_below_90"),
    )
