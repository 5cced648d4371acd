"""Attendance and on-call reports over the cleaned attendance table.

Every report starts from one clean row per (person, work day), so windows
partitioned by person hold at most one row per calendar day of that person,
however many raw punches, repeats and corrections arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import hhmm, iso_date, minute_of_day, month_start, week_start
from tillbook.functions.text import match_key
from tillbook.sources.attendance import WEEKDAYS

DAY_START = "09:00"
DAY_END = "17:30"
WEEK_MINUTES = 40 * 60


def minutes_worked():
    """Clock-out minus clock-in in minutes; a clock-out before clock-in is next day."""
    d = minute_of_day("clock_out") - minute_of_day("clock_in")
    return F.when(d < 0, d + 1440).otherwise(d).cast("int")


def shift_minutes(attendance: DataFrame) -> DataFrame:
    """Minutes worked per person and day, overnight shifts included (NULL without both times)."""
    return attendance.select("name", "work_date", minutes_worked().alias("minutes"))


def late_flag(start: str = DAY_START):
    return F.col("clock_in") > F.lit(start)


def early_flag(end: str = DAY_END):
    return F.col("clock_out") < F.lit(end)


def punctuality_flags(attendance: DataFrame, start: str = DAY_START,
                      end: str = DAY_END) -> DataFrame:
    """Late arrival and early departure per person-day (plain times of day)."""
    return attendance.select("name", "work_date", late_flag(start).alias("late"),
                             early_flag(end).alias("left_early"))


def attendance_summary(attendance: DataFrame) -> DataFrame:
    """Days, minutes and punctuality counts per person and month."""
    return (attendance
            .groupBy("name", month_start("work_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.coalesce(F.sum(minutes_worked()), F.lit(0)).cast("long").alias("minutes"),
                 F.count_if(F.coalesce(late_flag(), F.lit(False))).alias("late_days"),
                 F.count_if(F.coalesce(early_flag(), F.lit(False))).alias("early_days")))


def daily_presence(attendance: DataFrame) -> DataFrame:
    """People present, late and without clock-out on each day."""
    return attendance.groupBy("work_date").agg(
        F.count(F.lit(1)).alias("present"), F.count_if(F.coalesce(late_flag(), F.lit(False))).alias("late"),
        F.count_if(F.col("clock_out").isNull()).alias("missing_out"))


def weekly_overtime(attendance: DataFrame) -> DataFrame:
    """Minutes per person and week (Monday start) and the minutes above forty hours."""
    weekly = (attendance.groupBy("name", week_start("work_date").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("days"),
                   F.coalesce(F.sum(minutes_worked()), F.lit(0)).cast("long").alias("minutes")))
    return weekly.withColumn("overtime_minutes",
                             F.greatest(F.lit(0), F.col("minutes") - WEEK_MINUTES).cast("long"))


def _calendar(attendance: DataFrame):
    """Scalar subquery: sorted array of every date on which anyone has a record.

    Its size is bounded by the number of days the data spans, not by rows.
    """
    return attendance.select(F.array_sort(F.collect_set("work_date"))).scalar()


def attendance_absences(attendance: DataFrame) -> DataFrame:
    """Person-days on the work calendar without an attendance record.

    Per person, the calendar minus the person's own dates (both bounded by the
    number of calendar days), so no person x calendar join is materialized.
    """
    calendar = _calendar(attendance)
    per_person = attendance.groupBy("name").agg(F.collect_set("work_date").alias("_days"))
    return per_person.select("name", F.explode(F.array_except(calendar, F.col("_days")))
                             .alias("work_date"))


def shift_coverage_by_hour(attendance: DataFrame) -> DataFrame:
    """People on site for each weekday and hour, over the dates on which anyone was there.

    Hours after midnight count for the next date.  A person counts once per date and hour.
    """
    start, minutes = minute_of_day("clock_in"), minutes_worked()
    hours = F.sequence(F.floor(start / 60), F.floor((start + minutes - 1) / 60))
    on_site = (attendance.filter(minutes > 0).select("name", "work_date", F.explode(hours).alias("h"))
               .select("name", F.date_add("work_date", F.floor(F.col("h") / 24).cast("int")).alias("day"),
                       (F.col("h") % 24).cast("int").alias("hour")).distinct())
    per_hour = on_site.groupBy("day", "hour").agg(F.count("*").alias("people"))
    weekday = F.date_format("day", "E")
    days = per_hour.groupBy(weekday.alias("weekday")).agg(F.count_distinct("day").alias("n_days"))
    people = per_hour.groupBy(weekday.alias("weekday"), "hour").agg(F.sum("people").alias("person_days"))
    week = (attendance.sparkSession.createDataFrame([(day,) for day in WEEKDAYS], "weekday string")
            .select("weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    n_days, person_days = F.coalesce("n_days", F.lit(0)), F.coalesce("person_days", F.lit(0))
    return (week.join(days, "weekday", "left").join(people, ["weekday", "hour"], "left")
            .select("weekday", "hour", n_days.alias("n_days"), person_days.alias("person_days"),
                    F.when(n_days > 0, person_days / n_days).alias("avg_people")))


def late_streaks(attendance: DataFrame) -> DataFrame:
    """Each person's longest run of consecutive late records and where it started."""
    w = (Window.partitionBy("name").orderBy("work_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    late = F.coalesce(late_flag(), F.lit(False))
    marked = attendance.select("name", "work_date", late.alias("_late")).withColumn(
        "_run", F.sum(F.when(F.col("_late"), 0).otherwise(1)).over(w))
    # A run without late records has length 0, so everyone keeps a row.
    runs = marked.groupBy("name", "_run").agg(
        F.count_if("_late").alias("_len"), F.min(F.when(F.col("_late"), F.col("work_date"))).alias("_start"))
    # Longest run first, then the earliest start.
    best = runs.groupBy("name").agg(
        F.max(F.struct(F.col("_len"), F.negative(F.unix_date("_start")).alias("_neg"))).alias("_b"))
    return best.select("name", F.col("_b._len").cast("int").alias("longest_streak"),
                       F.date_from_unix_date(F.negative(F.col("_b._neg"))).alias("streak_start"))


def approx_shift_percentiles(attendance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of shift minutes per person.

    ``percentile_approx`` keeps a bounded quantile summary per group; with
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    m = shift_minutes(attendance).filter(F.col("minutes").isNotNull())
    return (m.groupBy("name")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_p"))
            .select("name", "n", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90")))


def attendance_file_audit(punches: DataFrame) -> DataFrame:
    """Per loaded file: rows, repeats, unreadable dates and times, people and load times.

    Identical rows are counted first (one row per distinct punch with its
    multiplicity), then summed per file.
    """
    distinct = punches.groupBy(*punches.columns).agg(F.count(F.lit(1)).alias("_c"))
    bad_date = iso_date("work_date").isNull()
    bad_time = hhmm("clock_in").isNull() | hhmm("clock_out").isNull()
    return (distinct.groupBy("source_file")
            .agg(F.sum("_c").alias("n_rows"),
                 (F.sum("_c") - F.count(F.lit(1))).alias("n_repeated"),
                 F.sum(F.when(bad_date, F.col("_c")).otherwise(0)).alias("bad_dates"),
                 F.sum(F.when(bad_time, F.col("_c")).otherwise(0)).alias("bad_times"),
                 F.count_distinct(match_key("name")).alias("n_people"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded")))


def _weekdays_frame(spark):
    return spark.createDataFrame([(i, d) for i, d in enumerate(WEEKDAYS)], "_i int, weekday string")


def oncall_coverage(roster: DataFrame) -> DataFrame:
    """Who covers each weekday, including days nobody covers (always seven rows)."""
    covered = (roster.groupBy("weekday")
               .agg(F.count_distinct("name").alias("n_people"),
                    F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("people")))
    # The seven-row weekday frame is the small side; coverage has one row per weekday.
    days = F.broadcast(_weekdays_frame(roster.sparkSession))
    return (days.join(covered, "weekday", "left")
            .select("weekday", F.coalesce("n_people", F.lit(0)).cast("long").alias("n_people"),
                    F.coalesce("people", F.lit("")).alias("people")))


def oncall_absent_days(roster: DataFrame, attendance: DataFrame) -> DataFrame:
    """Calendar days a person was on call by the roster but has no attendance record.

    Per person with attendance, the calendar minus the person's own dates (both
    bounded by the days the data spans), of which the covered weekdays are kept.
    """
    covers = (roster.select(match_key("name").alias("name"), "weekday").distinct()
              .groupBy("name").agg(F.collect_set("weekday").alias("_covered")))
    own = (attendance.join(covers.select("name"), "name", "left_semi")
           .groupBy("name").agg(F.collect_set("work_date").alias("_days")))
    weekday = F.date_format("work_date", "E")
    return (own.join(covers, "name")
            .select("name", "_covered", F.explode(F.array_except(_calendar(attendance), F.col("_days"))).alias("work_date"))
            .where(F.array_contains("_covered", weekday)).select("name", "work_date", weekday.alias("weekday")))
