"""Payroll: clean payroll rows, apply and audit raises, salary statistics.

Payroll and raise sheets are keyed by email.  The key is the address trimmed
and lower-cased; distinct rows that disagree under one key are conflicts and
are not guessed between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import email_key, strip_ws
from tillbook.operators.common import running_totals

MONEY = "decimal(12,2)"


def raised_salary(salary="salary", pct="pct") -> Column:
    """``salary x (100 + pct) / 100`` rounded half up to cents (exact decimals)."""
    s, p = F.col(salary) if isinstance(salary, str) else salary, F.col(pct) if isinstance(pct, str) else pct
    return F.round(s * (F.lit(100) + p) / F.lit(100), 2).cast(MONEY)


def salary_scan(salary_sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the payroll sheet into (one row per email_key, quarantine).

    Exact repeats count once.  Rows without salary or email go to the
    quarantine ('missing salary' / 'missing email'), as do all rows of a key
    held by more than one distinct row ('conflict').
    """
    rows = salary_sheet.distinct().withColumn("email_key", email_key("email"))
    problem = (F.when(F.col("email_key").isNull() | (F.col("email_key") == ""), "missing email")
               .when(F.col("salary").isNull(), "missing salary"))
    tagged = rows.withColumn("_problem", problem)
    usable = tagged.filter(F.col("_problem").isNull())
    grouped = (usable.groupBy("email_key")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.any_value("name").alias("name"),
                    F.any_value("job_title").alias("job_title"),
                    F.any_value("salary").alias("salary")))
    clean = grouped.filter(F.col("_n") == 1).select("email_key", "name", "job_title", "salary")
    conflicts = (usable.join(grouped.filter(F.col("_n") > 1).select("email_key"), "email_key")
                 .withColumn("_problem", F.lit("conflict")))
    quarantine = (tagged.filter(F.col("_problem").isNotNull()).unionByName(conflicts)
                  .select("name", "job_title", "salary", "email", F.col("_problem").alias("reason")))
    return clean, quarantine


def raise_rows(raise_sheet: DataFrame) -> DataFrame:
    """Distinct raise rows keyed by email_key; keys whose rows disagree are dropped."""
    rows = (raise_sheet.distinct().withColumn("email_key", email_key("email"))
            .filter(F.col("email_key").isNotNull() & (F.col("email_key") != "")))
    return (rows.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.any_value("salary").alias("raise_salary"),
                 F.any_value("pct").alias("pct"),
                 F.any_value("new_salary").alias("stored_new_salary"))
            .filter(F.col("_n") == 1).drop("_n"))


def _payroll_with_raises(salary_sheet: DataFrame, raise_sheet: DataFrame) -> DataFrame:
    payroll, _ = salary_scan(salary_sheet)
    raises = raise_rows(raise_sheet).withColumn("_matched", F.lit(True))
    joined = payroll.join(raises, "email_key", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    pct = F.when(matched, F.col("pct")).otherwise(F.lit(0).cast("decimal(5,2)"))
    return (joined.withColumn("_matched", matched)
            .withColumn("pct", pct.cast("decimal(5,2)"))
            .withColumn("computed_salary", raised_salary("salary", "pct")))


def salary_raise(salary_sheet: DataFrame, raise_sheet: DataFrame) -> DataFrame:
    """New salary of every payroll employee (no raise means zero percent)."""
    return _payroll_with_raises(salary_sheet, raise_sheet).select(
        "email_key", "salary", "pct", "computed_salary")


def payroll_raise(salary_sheet: DataFrame, raise_sheet: DataFrame) -> DataFrame:
    """The new payroll table with the raise applied and the stored result audited."""
    df = _payroll_with_raises(salary_sheet, raise_sheet)
    stored = F.when(F.col("_matched"), F.col("stored_new_salary"))
    return df.select(
        "email_key", "name", "job_title", F.col("salary").alias("old_salary"), "pct",
        F.col("computed_salary").alias("new_salary"),
        stored.cast(MONEY).alias("stored_new_salary"),
        F.when(F.col("_matched"), F.col("stored_new_salary").eqNullSafe(F.col("computed_salary")))
        .alias("audit_ok"))


def salary_raise_audit(raise_sheet: DataFrame) -> DataFrame:
    """Raise rows whose stored new salary breaks the raise formula."""
    rows = raise_sheet.distinct().withColumn("computed_salary", raised_salary("salary", "pct"))
    return (rows.filter(~F.col("new_salary").eqNullSafe(F.col("computed_salary")))
            .select("email", "new_salary", "computed_salary",
                    (F.col("new_salary") - F.col("computed_salary")).cast(MONEY).alias("delta")))


def raise_stale_base(raise_sheet: DataFrame, salary_sheet: DataFrame) -> DataFrame:
    """Raise rows computed from a salary other than the current payroll salary."""
    payroll, _ = salary_scan(salary_sheet)
    rows = (raise_sheet.distinct().withColumn("email_key", email_key("email"))
            .filter(F.col("salary").isNotNull())
            .select("email_key", F.col("salary").alias("raise_salary")).distinct())
    return (rows.join(payroll.select("email_key", F.col("salary").alias("payroll_salary")),
                      "email_key")
            .filter(F.col("raise_salary") != F.col("payroll_salary"))
            .select("email_key", "raise_salary", "payroll_salary",
                    (F.col("raise_salary") - F.col("payroll_salary")).cast(MONEY).alias("diff")))


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``, with no group gathered in one task.

    Rows are first counted per (group, value).  Running totals of those counts
    in (group, value) order come from a range-partitioned sort, so a group
    with very many distinct values spreads over many tasks.  Each value then
    knows the ranks it covers within its group, and the median is the value
    at rank ceil(n/2) averaged with the value at rank n/2 + 1 (the same value
    when n is odd).
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(hist, [F.col(group).asc_nulls_first(), F.col(value).asc()], "_c", "_hi")
    per_group = cum.groupBy(F.col(group).alias("_g")).agg(
        F.min(F.col("_hi") - F.col("_c")).alias("_base"), F.sum("_c").alias("_n"))
    ranked = (cum.join(per_group, F.col(group).eqNullSafe(F.col("_g")))
              .select(group, value, "_n",
                      (F.col("_hi") - F.col("_base")).alias("_hi"),
                      (F.col("_hi") - F.col("_base") - F.col("_c") + 1).alias("_lo")))
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    v = F.col(value).cast("double")
    picked = ranked.select(group,
                           F.when((F.col("_lo") <= r1) & (r1 <= F.col("_hi")), v).alias("_v1"),
                           F.when((F.col("_lo") <= r2) & (r2 <= F.col("_hi")), v).alias("_v2"))
    return picked.groupBy(group).agg(((F.max("_v1") + F.max("_v2")) / 2).alias("median"))


def salary_band_stats(salary_sheet: DataFrame) -> DataFrame:
    """Count, minimum, median, mean and maximum salary per job title."""
    payroll, _ = salary_scan(salary_sheet)
    rows = payroll.select(strip_ws("job_title").alias("job_title"), "salary")
    stats = rows.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("n"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg(F.col("salary").cast("double")).alias("mean_salary"))
    med = exact_median(rows, "job_title", "salary").withColumnRenamed("median", "median_salary")
    return stats.join(med, stats["job_title"].eqNullSafe(med["job_title"])).select(
        stats["job_title"], "n", "min_salary", "max_salary", "mean_salary", "median_salary")


def raise_budget_by_title(salary_sheet: DataFrame, raise_sheet: DataFrame) -> DataFrame:
    """Yearly cost of the raises per job title."""
    df = _payroll_with_raises(salary_sheet, raise_sheet).filter(
        (F.col("pct") > 0) & F.col("computed_salary").isNotNull())
    return (df.groupBy(strip_ws("job_title").alias("job_title"))
            .agg(F.count(F.lit(1)).alias("n_raised"),
                 F.sum(F.col("computed_salary") - F.col("salary")).cast("decimal(18,2)")
                 .alias("increase"),
                 F.avg(F.col("pct").cast("double")).alias("mean_pct")))


def payroll_personnel_reconcile(salary_sheet: DataFrame, personnel_records: DataFrame) -> DataFrame:
    """Email keys on either side of payroll and personnel, and who is missing where.

    ``personnel_records`` are well-formed personnel records.
    """
    pay = (salary_sheet.withColumn("email_key", email_key("email"))
           .filter(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
           .groupBy("email_key").agg(F.min("name").alias("payroll_name")))
    per = (personnel_records.withColumn("email_key", email_key("email"))
           .filter(F.col("email_key") != "")
           .groupBy("email_key")
           .agg(F.max(F.struct("record_no", "name")).alias("_last"))
           .select("email_key", F.col("_last.name").alias("personnel_name")))
    pay = pay.withColumn("_p", F.lit(True))
    per = per.withColumn("_q", F.lit(True))
    return (pay.join(per, "email_key", "full_outer")
            .select("email_key", F.coalesce("_p", F.lit(False)).alias("in_payroll"),
                    F.coalesce("_q", F.lit(False)).alias("in_personnel"),
                    "payroll_name", "personnel_name"))
