"""One directory of all employees, from sources that know people by email and sources that know them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import email_key, match_key
from tillbook.operators.payroll import salary_scan
from tillbook.sources.attendance import WEEKDAYS
from tillbook.sources.personnel import well_formed_stored


def employee_directory(salary_sheet: DataFrame, personnel: DataFrame, attendance: DataFrame, roster: DataFrame) -> DataFrame:
    """One entry per email address in the payroll or the personnel sheet, with attendance and on-call days.

    Attendance and roster hold names only.  They are added where one entry alone has the name, and are null where several
    share it.  Each side is summed up by name before the join, so a frequent name is one row.
    """
    records = (well_formed_stored(personnel).withColumn("email_key", email_key("email")).where("email_key != ''")
               .groupBy("email_key").agg(F.max_by(F.struct("name", "role", "phone"), "record_no").alias("record")))
    payroll = salary_scan(salary_sheet)[0].select("email_key", F.struct("name", "job_title", "salary").alias("pay"))
    paid = F.col("pay").isNotNull()
    people = payroll.join(records, "email_key", "full").select(
        "email_key", F.when(paid, F.col("pay.name")).otherwise(F.col("record.name")).alias("name"),
        F.when(paid, F.col("pay.job_title")).otherwise(F.col("record.role")).alias("job_title"),
        F.col("pay.salary").alias("salary"), F.col("record.phone").alias("phone"))
    people = people.withColumn("known_as", F.nullif(match_key("name"), F.lit("")))

    holders = people.where("known_as IS NOT NULL").groupBy("known_as").agg((F.count(F.lit(1)) > 1).alias("shared"))
    days = attendance.groupBy(F.col("name").alias("known_as")).agg(F.count(F.lit(1)).alias("days"), F.max("work_date").alias("last"))
    order = F.array(*map(F.lit, WEEKDAYS))
    covered = roster.groupBy(match_key("name").alias("known_as")).agg(F.collect_set("weekday").alias("weekdays"))
    covered = covered.select("known_as", F.array_join(F.array_intersect(order, "weekdays"), ", ").alias("oncall"))
    joined = people.join(holders, "known_as", "left").join(days, "known_as", "left").join(covered, "known_as", "left")
    alone = ~F.coalesce("shared", F.lit(False))
    return joined.select(
        "email_key", "name", "job_title", "salary", "phone", (~alone).alias("name_shared"),
        F.when(alone, F.coalesce("days", F.lit(0))).cast("long").alias("days_attended"),
        F.when(alone, F.col("last")).alias("last_attended"), F.when(alone, F.coalesce("oncall", F.lit(""))).alias("oncall_days"))
