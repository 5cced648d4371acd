"""Attendance against each person's own shift plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import HHMM_SHAPE, minute_of_day
from tillbook.functions.text import match_key


def planned_shifts(shift_plans: DataFrame, attendance: DataFrame) -> DataFrame:
    """(name, work_date, planned_start, planned_end) for every date of the calendar on which a person has a shift.

    The calendar is all dates with attendance.  A plan holds until the person's next one, so each is laid out over
    its own dates only.  Of plans that start on one day, the greatest plan_id counts.
    """
    calendar = attendance.select("work_date").distinct()
    plans = (shift_plans.where("valid_from IS NOT NULL").groupBy(match_key("name").alias("name"), "valid_from")
             .agg(F.max_by("days", "plan_id").alias("days")))
    following = F.lead("valid_from").over(Window.partitionBy("name").orderBy("valid_from"))
    spans = plans.withColumns({
        "start": F.greatest("valid_from", attendance.select(F.min("work_date")).scalar()),
        "end": F.least(F.date_sub(following, 1), attendance.select(F.max("work_date")).scalar())})
    dates = spans.where("start <= end").select("name", "days", F.explode(F.sequence("start", "end")).alias("work_date"))
    shift = F.get(F.filter("days", lambda day: day["weekday"] == F.date_format("work_date", "E")), F.lit(0))
    return (dates.withColumn("shift", shift).where("shift IS NOT NULL").join(calendar, "work_date", "left_semi")
            .select("name", "work_date", F.col("shift.start_time").alias("planned_start"), F.col("shift.end_time").alias("planned_end")))


def _minutes_after(later: str, earlier: str) -> Column:
    """Minutes from one time of day to another, the shorter way around the clock; 0 when that is backwards."""
    minute = lambda c: F.when(F.col(c).rlike(HHMM_SHAPE), minute_of_day(c))
    around = F.pmod(minute(later) - minute(earlier) + 720, F.lit(1440)) - 720
    return F.when(around < 0, 0).otherwise(around).cast("int")


def schedule_adherence(shift_plans: DataFrame, attendance: DataFrame) -> DataFrame:
    """Each planned or worked person-day: whether both agree, minutes late and minutes left early."""
    worked = attendance.select("name", "work_date", "clock_in", "clock_out", F.lit(True).alias("here"))
    planned = planned_shifts(shift_plans, attendance).withColumn("planned", F.lit(True))
    status = F.when(F.col("here") & F.col("planned"), "worked").when(F.col("planned"), "absent").otherwise("unplanned")
    return planned.join(worked, ["name", "work_date"], "full").select(
        "name", "work_date", status.alias("status"), "planned_start", "planned_end",
        _minutes_after("clock_in", "planned_start").alias("late_minutes"), _minutes_after("planned_end", "clock_out").alias("early_minutes"))
