"""Attendance punches and on-call roster lines: cleaning scans with quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import hhmm, iso_date
from tillbook.functions.text import match_key, strip_ws

ATTENDANCE_COLUMNS = ["name", "work_date", "clock_in", "clock_out", "source_file", "loaded_at"]


def clean_punch_columns(punches: DataFrame) -> DataFrame:
    """Row-level cleaning: person key, real ISO date, valid HH:mm times or NULL."""
    return punches.select(
        match_key("name").alias("name"),
        iso_date("work_date").alias("work_date"),
        hhmm("clock_in").alias("clock_in"),
        hhmm("clock_out").alias("clock_out"),
        "source_file", "loaded_at",
        F.col("work_date").alias("_raw_date"))


def winner_struct() -> Column:
    """Ordering of competing rows of one person-day: latest load, then times (NULL lowest)."""
    return F.struct("loaded_at", "clock_in", "clock_out", "source_file")


def latest_per_person_day(cleaned: DataFrame) -> DataFrame:
    """One row per (name, work_date): the greatest (loaded_at, clock_in, clock_out).

    ``max(struct)`` is a partial aggregate, so repeated and restated rows of a
    person-day collapse in each task before the shuffle.
    """
    return (cleaned.groupBy("name", "work_date")
            .agg(F.max(winner_struct()).alias("_w"))
            .select("name", "work_date", F.col("_w.clock_in").alias("clock_in"),
                    F.col("_w.clock_out").alias("clock_out"),
                    F.col("_w.source_file").alias("source_file"),
                    F.col("_w.loaded_at").alias("loaded_at")))


def attendance_scan(punches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split punches into (one clean row per person and day, quarantined rows).

    Rows whose work date is not a real ``yyyy-mm-dd`` date are quarantined
    with their file; corrections and late files win by ``loaded_at``.
    """
    cleaned = clean_punch_columns(punches)
    quarantine = (cleaned.filter(F.col("work_date").isNull())
                  .select("source_file", F.col("_raw_date").alias("work_date"), "name",
                          F.lit("impossible date").alias("reason")))
    clean = latest_per_person_day(cleaned.filter(F.col("work_date").isNotNull()).drop("_raw_date"))
    return clean, quarantine


def clean_attendance(punches: DataFrame) -> DataFrame:
    return attendance_scan(punches)[0]


# Day tokens accepted in roster lines (lower case) and the weekday they name.
WEEKDAY_NAMES = [
    ("mon", "Mon"), ("monday", "Mon"),
    ("tue", "Tue"), ("tuesday", "Tue"),
    ("wed", "Wed"), ("wednesday", "Wed"),
    ("thu", "Thu"), ("thursday", "Thu"),
    ("fri", "Fri"), ("friday", "Fri"),
    ("sat", "Sat"), ("saturday", "Sat"),
    ("sun", "Sun"), ("sunday", "Sun"),
]
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _weekday_of_token(token: Column) -> Column:
    lookup = F.create_map(*[x for pair in WEEKDAY_NAMES for x in (F.lit(pair[0]), F.lit(pair[1]))])
    return F.try_element_at(lookup, F.lower(strip_ws(token)))


def roster_scan(roster_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split roster text lines into (source_file, name, weekday) rows and a quarantine.

    A line reads ``Name: Mon, Tue``.  Empty lines and lines without a colon
    are quarantined whole; day tokens that name no weekday are quarantined
    one by one, with file and line number.
    """
    text = strip_ws(F.col("line"))
    lines = roster_lines.select("source_file", "line_no", text.alias("_text"))
    readable = F.col("_text").contains(":")
    bad_lines = (lines.filter(~readable)
                 .select("source_file", "line_no", F.col("_text").alias("text"),
                         F.when(F.col("_text") == "", "empty line").otherwise("no colon")
                         .alias("reason")))
    tokens = (lines.filter(readable)
              .select("source_file", "line_no",
                      strip_ws(F.substring_index("_text", ":", 1)).alias("name"),
                      F.explode(F.split(F.expr("substr(_text, instr(_text, ':') + 1)"), ","))
                      .alias("_token"))
              .withColumn("weekday", _weekday_of_token(F.col("_token"))))
    bad_tokens = (tokens.filter(F.col("weekday").isNull())
                  .select("source_file", "line_no", F.col("_token").alias("text"),
                          F.lit("unknown day").alias("reason")))
    clean = (tokens.filter(F.col("weekday").isNotNull())
             .select("source_file", "name", "weekday").distinct())
    return clean, bad_lines.unionByName(bad_tokens)
