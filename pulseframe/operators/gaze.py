"""Eye-tracker measures: fixation share, blink onsets, pupil size, frame timing.

Frames are ordered by ``(ts, frame_number)`` within a recording and grouped in
time buckets, like vital samples, so the step from one frame to the next is
found block-wise (see :func:`pulseframe.operators.blocks.previous_row`).

Definitions: a step is a frame and the frame before it, its size the distance
between their gaze points; a fixation step is shorter than ``fixation_px``;
a blink onset is a closed left eye after an open one (or at the first frame);
a frame's pupil is the mean of the measured (non-zero) pupil sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.functions.columns import epoch_seconds, micros_between, seconds_between, truncate
from pulseframe.operators.blocks import latest_before, previous_row, running_total
from pulseframe.operators.clean import time_block
from pulseframe.operators.episodes import rows_in_intervals
from pulseframe.operators.stats import pearson
from pulseframe.plans.materialize import materialize

KEY = "recording_id"
FIXATION_PX = 50.0


def distinct_frames(gaze: DataFrame) -> DataFrame:
    """One row per ``(recording_id, frame_number)``; copies share every value."""
    return gaze.dropDuplicates([KEY, "frame_number"])


def frame_steps(gaze: DataFrame, cfg: WorkloadConfig = DEFAULT, fixation_px: float = FIXATION_PX) -> DataFrame:
    """Timed frames with ``tblock``, ``step`` size, ``fixation``, ``blink_onset`` and ``pupil``."""
    frames = (
        gaze.filter(F.col("ts").isNotNull())
        .withColumn("tblock", F.floor(epoch_seconds("ts") / F.lit(cfg.time_block_s)).cast("long"))
        .repartition(KEY, "tblock")
        .dropDuplicates([KEY, "tblock", "frame_number"])
    )
    with_prev = previous_row(
        frames, [KEY], "tblock", ["ts", "frame_number"], ["gaze_x", "gaze_y", "left_blink"]
    )
    step = F.hypot(
        F.col("gaze_x") - F.col("prev_gaze_x"), F.col("gaze_y") - F.col("prev_gaze_y")
    )
    left = F.when(F.col("left_pupil_size") > 0, F.col("left_pupil_size"))
    right = F.when(F.col("right_pupil_size") > 0, F.col("right_pupil_size"))
    pupil = F.when(left.isNull(), right).when(right.isNull(), left).otherwise((left + right) / 2)
    return with_prev.select(
        KEY,
        "tblock",
        "frame_number",
        "ts",
        step.alias("step"),
        (step < F.lit(fixation_px)).alias("fixation"),
        (
            (F.col("left_blink") == 1)
            & (F.col("prev_left_blink").isNull() | (F.col("prev_left_blink") == 0))
        ).alias("blink_onset"),
        pupil.alias("pupil"),
    )


def gaze_fixations(
    gaze: DataFrame,
    cfg: WorkloadConfig = DEFAULT,
    fixation_px: float = FIXATION_PX,
    longest_step_ms: int = 200,
    shortest_ms: int = 100,
) -> DataFrame:
    """Every fixation of a recording with its place and duration.

    A fixation is a run of open-eyed frames with a known gaze point, each near
    the one before in place and time, that lasts ``shortest_ms`` or longer.
    Frames of one run may lie in several time blocks.
    """
    order = ["ts", "frame_number"]
    frames = gaze.filter(F.col("ts").isNotNull()).withColumn("tblock", time_block("ts", cfg))
    usable = (F.col("left_blink") == 0) & (F.col("right_blink") == 0) & ((F.col("gaze_x") != 0) | (F.col("gaze_y") != 0))
    frames = (
        frames.repartition(KEY, "tblock")
        .dropDuplicates([KEY, "tblock", "frame_number"])
        .select(KEY, "tblock", *order, "gaze_x", "gaze_y", usable.alias("usable"))
    )
    steps = previous_row(frames, [KEY], "tblock", order, ["ts", "gaze_x", "gaze_y", "usable"])
    near = F.hypot(F.col("gaze_x") - F.col("prev_gaze_x"), F.col("gaze_y") - F.col("prev_gaze_y")) < fixation_px
    follows = F.col("prev_usable") & near & (micros_between("prev_ts", "ts") <= longest_step_ms * 1000)
    begins = F.col("usable") & ~F.coalesce(follows, F.lit(False))
    runs = (
        running_total(steps, [KEY], "tblock", order, begins.cast("int"), "run")
        .filter("usable")
        .groupBy(KEY, "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("frames"),
            F.avg("gaze_x").alias("mean_x"),
            F.avg("gaze_y").alias("mean_y"),
        )
        .withColumn("duration_ms", micros_between("start_ts", "end_ts") / F.lit(1000.0))
        .filter(F.col("duration_ms") >= shortest_ms)
        .withColumn("tblock", time_block("start_ts", cfg))
    )
    numbered = running_total(runs, [KEY], "tblock", ["run"], F.lit(1), "fixation")
    return numbered.select(
        KEY, F.col("fixation").cast("int").alias("fixation"), "start_ts", "end_ts", "duration_ms", "frames", "mean_x", "mean_y"
    )


def _measures(prefix: str = ""):
    return [
        F.count(F.lit(1)).alias(f"{prefix}frames"),
        F.count("step").alias(f"{prefix}steps"),
        F.count_if(F.col("fixation")).alias(f"{prefix}fixations"),
        F.sum("pupil").alias(f"{prefix}pupil_sum"),
        F.count("pupil").alias(f"{prefix}pupil_n"),
    ]


def gaze_metrics(steps: DataFrame) -> DataFrame:
    """Per recording and minute: frames, fixation share, blink onsets, pupil dilation."""
    minute = steps.groupBy(KEY, truncate("ts", "1 minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.try_divide(F.count_if(F.col("fixation")), F.count("step")).alias("fixation_share"),
        F.count_if(F.col("blink_onset")).alias("blink_onsets"),
        F.avg("pupil").alias("_pupil"),
    )
    overall = steps.groupBy(KEY).agg(F.avg("pupil").alias("_rec_pupil"))
    return minute.join(overall, KEY).select(
        KEY,
        "minute",
        "frames",
        F.col("fixation_share").cast("double").alias("fixation_share"),
        "blink_onsets",
        (F.col("_pupil") - F.col("_rec_pupil")).alias("pupil_dilation"),
    )


def gaze_by_episode(
    steps: DataFrame, pulse_eps: DataFrame, cfg: WorkloadConfig = DEFAULT
) -> DataFrame:
    """Frames, fixation share and pupil inside each pulse episode against the rest.

    Inside sums come from a bucketed interval join; outside sums are the
    recording's totals minus the inside ones.
    """
    totals = steps.groupBy(KEY).agg(*_measures("t_"))
    inside = rows_in_intervals(
        steps, pulse_eps.select(KEY, "episode", "start_ts", "end_ts"), cfg.time_block_s
    )
    inside = inside.groupBy(KEY, "episode").agg(*_measures("i_"))
    eps = pulse_eps.select(KEY, "episode").join(totals, KEY).join(inside, [KEY, "episode"], "left")
    zero = F.lit(0)

    def i(c):
        return F.coalesce(F.col(f"i_{c}"), zero)

    def o(c):
        return F.col(f"t_{c}") - i(c)

    return eps.select(
        KEY,
        "episode",
        i("frames").cast("long").alias("frames_in"),
        o("frames").cast("long").alias("frames_out"),
        F.try_divide(i("fixations").cast("double"), i("steps")).alias("fixation_share_in"),
        F.try_divide(o("fixations").cast("double"), o("steps")).alias("fixation_share_out"),
        F.try_divide(F.coalesce(F.col("i_pupil_sum"), F.lit(0.0)), i("pupil_n")).alias("pupil_in"),
        F.try_divide(F.col("t_pupil_sum") - F.coalesce(F.col("i_pupil_sum"), F.lit(0.0)), o("pupil_n")).alias(
            "pupil_out"
        ),
    )


def gaze_by_workload_level(steps: DataFrame, levels: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Frames, fixation share, blink onsets and pupil size at each workload level of a recording.

    ``levels`` holds kept samples with their ``workload_level``.  A frame has
    the level of the latest sample at or before it; frames before the first
    sample or after the last have none and are left out.
    """
    levels = levels.select(KEY, "sample_id", "ts", "workload_level", time_block("ts", cfg).alias("tblock"))
    known = latest_before(materialize(steps), materialize(levels), [KEY], "tblock", ["sample_id"], "workload_level")
    return known.filter(F.col("workload_level").isNotNull()).groupBy(KEY, "workload_level").agg(
        F.count(F.lit(1)).alias("frames"),
        F.try_divide(F.count_if("fixation").cast("double"), F.count("step")).alias("fixation_share"),
        F.count_if("blink_onset").alias("blink_onsets"),
        F.avg("pupil").alias("mean_pupil"),
    )


def gaze_frame_gaps(gaze: DataFrame, cfg: WorkloadConfig = DEFAULT) -> DataFrame:
    """Per recording: frames, lost frames, span, longest gap and effective frame rate."""
    frames = distinct_frames(gaze)
    counts = frames.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("frames"),
        (F.max("frame_number") - F.min("frame_number") + 1 - F.count(F.lit(1))).alias("lost_frames"),
    )
    timed = frames.filter(F.col("ts").isNotNull()).withColumn(
        "tblock", F.floor(epoch_seconds("ts") / F.lit(cfg.time_block_s)).cast("long")
    ).repartition(KEY, "tblock")
    with_prev = previous_row(timed, [KEY], "tblock", ["ts", "frame_number"], ["ts"])
    gap_ms = micros_between("prev_ts", "ts").cast("double") / 1000.0
    timing = with_prev.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_timed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(gap_ms).alias("max_gap_ms"),
    )
    span = seconds_between("first_ts", "last_ts")
    return counts.join(timing, KEY, "left").select(
        KEY,
        "frames",
        "lost_frames",
        "first_ts",
        "last_ts",
        "max_gap_ms",
        F.try_divide((F.col("_timed") - 1).cast("double"), span).alias("frame_rate"),
    )


def gaze_validity(gaze: DataFrame) -> DataFrame:
    """Per recording: shares of unmeasured pupils, blinks, eye disagreement, zero gaze."""
    frames = distinct_frames(gaze)

    def share(cond):
        return F.avg(cond.cast("double"))

    return frames.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("frames"),
        share((F.col("left_pupil_size") == 0) | (F.col("right_pupil_size") == 0)).alias("pupil_missing"),
        share((F.col("left_blink") == 1) | (F.col("right_blink") == 1)).alias("blink_share"),
        share(F.col("left_blink") != F.col("right_blink")).alias("blink_disagree"),
        share((F.col("gaze_x") == 0) & (F.col("gaze_y") == 0)).alias("zero_gaze"),
        F.count_if(F.col("ts").isNull()).alias("no_time"),
    )


def _pearson(a: str, b: str):
    """Sample Pearson r over rows where both are present; null under two pairs or a constant side."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    return pearson(F.when(both, F.col(a)), F.when(both, F.col(b)))


def gaze_vitals_correlation(gaze_minutes: DataFrame, valid: DataFrame) -> DataFrame:
    """Per recording: how minute gaze measures move with minute pulse and SpO2.

    ``gaze_minutes`` is :func:`gaze_metrics` output; ``valid`` holds valid
    samples.  Minutes with both gaze frames and vital samples are paired on
    ``(recording_id, minute)``, so a long recording is spread over many tasks,
    and the per-recording correlations are partial aggregates.
    """
    vitals = valid.groupBy(KEY, truncate("ts", "1 minute").alias("minute")).agg(
        F.avg("pulse_rate").alias("mean_pulse"), F.avg("spo2").alias("mean_spo2")
    )
    paired = gaze_minutes.select(KEY, "minute", "fixation_share", "pupil_dilation").join(
        vitals, [KEY, "minute"]
    )
    return paired.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("minutes"),
        _pearson("pupil_dilation", "mean_pulse").alias("r_pupil_pulse"),
        _pearson("fixation_share", "mean_pulse").alias("r_fixation_pulse"),
        _pearson("pupil_dilation", "mean_spo2").alias("r_pupil_spo2"),
        _pearson("fixation_share", "mean_spo2").alias("r_fixation_spo2"),
    )
