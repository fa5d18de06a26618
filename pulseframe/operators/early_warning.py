"""The risk that hypoxemia begins within minutes, learned from other subjects.

The model is a table of counts: how many minutes of each state (level of SpO2,
and its fall against the minutes before) were followed by hypoxemia.  A
subject's own minutes are subtracted from the counts before its risks are
read, so every risk comes from other subjects only, without a fit for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.config import DEFAULT, WorkloadConfig
from pulseframe.functions.columns import epoch_seconds, truncate
from pulseframe.operators.blocks import with_neighbours
from pulseframe.operators.clean import time_block

KEY = "recording_id"
STATE = ["level", "fall"]
LEVELS = (92, 100)  # whole percent; lower and higher values count as the nearest
FALLS = (-2, 8)  # half percents below the minutes before
NO_HISTORY = -3  # the fall of a minute without samples before it
# a state's rate counts as much as this many minutes with the rate of its level, and likewise a level's
PRIOR_MINUTES = 20


def warning_minutes(valid: DataFrame, cfg: WorkloadConfig = DEFAULT, minutes: int = 5) -> DataFrame:
    """Each minute with samples and its state, and what the next ``minutes`` bring.

    ``label`` says whether hypoxemia follows; it is null if no samples follow.
    Minutes of hypoxemia are left out, as there is nothing to warn of.
    """
    low = F.max(F.col("spo2") < cfg.hypoxemia_below).alias("low")
    each = valid.groupBy(KEY, truncate("ts", "1 minute").alias("ts")).agg(F.avg("spo2").alias("spo2"), low)
    each = each.withColumns({"tblock": time_block("ts", cfg), "at": F.floor(epoch_seconds("ts") / 60)})
    near = with_neighbours(each, "tblock", cfg.time_block_s, 60 * minutes, 60 * minutes)
    around = Window.partitionBy(KEY, "tblock").orderBy("at")
    fall = F.avg("spo2").over(around.rangeBetween(-minutes, -1)) - F.col("spo2")
    near = near.withColumns({"label": F.max("low").over(around.rangeBetween(1, minutes)), "change": fall})

    def within(value: Column, bounds: tuple[int, int]) -> Column:
        return F.least(F.greatest(F.floor(value), F.lit(bounds[0])), F.lit(bounds[1])).cast("int")

    # rounded, so that the order in which a mean is summed can't change its bin
    return near.filter(F.col("own") & ~F.col("low")).select(
        KEY,
        F.col("ts").alias("minute"),
        within(F.round("spo2", 6), LEVELS).alias("level"),
        F.when(F.col("change").isNull(), NO_HISTORY).otherwise(within(F.round(F.col("change") * 2, 6), FALLS)).alias("fall"),
        "label",
    )


def _counts(labelled: DataFrame, *keys: str) -> DataFrame:
    return labelled.groupBy(*keys, *STATE).agg(F.count(F.lit(1)).alias("minutes"), F.count_if("label").alias("warned"))


def _with_wider(counts: DataFrame, *keys: str) -> DataFrame:
    """Counts of each state with those of its level and of all; groups have at most one row per state."""
    wider = {"level": Window.partitionBy(*keys, "level"), "all": Window.partitionBy(*keys)}
    return counts.withColumns({f"{name}_{c}": F.sum(c).over(w) for name, w in wider.items() for c in ("minutes", "warned")})


def fit_warning_model(labelled: DataFrame) -> DataFrame:
    """The model: for every possible state, the minutes seen and those that hypoxemia followed."""
    one = labelled.sparkSession.range(1)
    grid = one.select(F.explode(F.sequence(F.lit(LEVELS[0]), F.lit(LEVELS[1]))).alias("level"))
    grid = grid.select("level", F.explode(F.sequence(F.lit(NO_HISTORY), F.lit(FALLS[1]))).alias("fall"))
    return grid.join(_counts(labelled), STATE, "left").fillna(0)


def _risk(count) -> Column:
    """The rate of a state, drawn towards that of its level and of all minutes; null without any minutes."""
    rate = F.try_divide(count("all_warned").cast("double"), count("all_minutes"))
    for part in ("level_", ""):
        rate = (count(f"{part}warned") + PRIOR_MINUTES * rate) / (count(f"{part}minutes") + PRIOR_MINUTES)
    return rate


def score_minutes(minutes: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk`` to the minutes of new recordings, whose subjects the model hasn't seen."""
    risks = _with_wider(model).select(*STATE, _risk(F.col).alias("risk"))
    return minutes.join(risks, STATE)


def risk_from_other_subjects(labelled: DataFrame, recordings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk`` to the minutes that ``model`` was fitted on, each without its own subject's minutes.

    A recording without a subject is a subject of its own; ``risk`` is null if there is no other subject.
    """
    codes = recordings.filter(F.col("subject_code").isNotNull()).select(KEY, "subject_code")
    per_recording = _counts(labelled, KEY).join(codes, KEY, "left")
    alone = F.when(F.col("subject_code").isNull(), F.col(KEY))
    per_recording = per_recording.withColumn("alone", alone)
    subject = ["subject_code", "alone"]
    own = per_recording.groupBy(*subject, *STATE).agg(F.sum("minutes").alias("minutes"), F.sum("warned").alias("warned"))
    own = _with_wider(own, *subject)
    counts = [c for c in own.columns if c.endswith(("minutes", "warned"))]
    own = own.select(*subject, *STATE, *[F.col(c).alias(f"own_{c}") for c in counts])
    risks = own.join(_with_wider(model), STATE).withColumn("risk", _risk(lambda c: F.col(c) - F.col(f"own_{c}")))
    same = F.col("r.subject_code").eqNullSafe(F.col("s.subject_code")) & F.col("r.alone").eqNullSafe(F.col("s.alone"))
    same &= (F.col("r.level") == F.col("s.level")) & (F.col("r.fall") == F.col("s.fall"))
    known = per_recording.alias("r").join(risks.alias("s"), same).select(f"r.{KEY}", "r.level", "r.fall", "s.risk")
    return labelled.join(known, [KEY, *STATE])


def separation(scored: DataFrame, steps: int = 1000) -> DataFrame:
    """How well ``risk`` tells labelled minutes apart: one row with the area under the ROC curve.

    It is the chance that a minute before hypoxemia has a higher risk than
    another one, where risks equal to a thousandth count half.
    """
    counts = scored.filter(F.col("risk").isNotNull()).groupBy(F.round(F.col("risk") * steps).alias("step")).agg(
        F.count_if("label").alias("warned"), F.count_if(~F.col("label")).alias("quiet")
    )
    # one row per step
    below = F.sum("quiet").over(Window.orderBy("step")) - F.col("quiet") / 2
    ranked = counts.withColumn("wins", F.col("warned") * below)
    return ranked.agg(
        F.coalesce(F.sum("warned"), F.lit(0)).alias("warned"),
        F.coalesce(F.sum("quiet"), F.lit(0)).alias("quiet"),
        F.try_divide(F.sum("wins"), F.sum("warned").cast("double") * F.sum("quiet")).alias("auc"),
    )
