"""Checks and profiles over personnel records beyond the forms themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import completed_years, us_date
from tillbook.functions.status import status_code, status_matched
from tillbook.functions.text import email_key, strip_ws, unicode_digit_class
from tillbook.operators.forms import kept_records
from tillbook.sources.personnel import well_formed, well_formed_stored
from tillbook.sources.sheets import cell_named
from tillbook.sources.tables import PERSONNEL_TEXT_COLUMNS
from tillbook.session import ensure_checkpoint_dir


def ssn_digits(c="ssn"):
    """SSN with every non-digit removed, kept only when exactly nine ASCII digits."""
    digits = F.regexp_replace(F.col(c), f"[^{unicode_digit_class()}]", "")
    return F.when(digits.rlike(r"^[0-9]{9}$"), digits)


def work_authorization_expiry(personnel: DataFrame, as_of: str = "2025-06-30",
                              window_days: int = 180) -> DataFrame:
    """Authorized workers (CB_4) whose authorization expires within the window, or already did."""
    recs = (well_formed_stored(personnel)
            .filter(status_code("status") == "CB_4")
            .withColumn("expiry", us_date("expiry_date"))
            .filter(F.col("expiry").isNotNull())
            .withColumn("days_left",
                        F.datediff(F.col("expiry"), F.lit(as_of).cast("date")).cast("int")))
    return recs.filter(F.col("days_left") <= window_days).select("record_no", "name", "expiry",
                                                                 "days_left")


def personnel_duplicate_ssn(personnel: DataFrame) -> DataFrame:
    """SSNs carried by records of more than one person (first, last name, birth date)."""
    recs = (well_formed_stored(personnel)
            .select(ssn_digits().alias("ssn_digits"),
                    F.struct(strip_ws("first_name"), strip_ws("last_name"),
                             strip_ws("birth_date")).alias("_person"))
            .filter(F.col("ssn_digits").isNotNull()))
    return (recs.groupBy("ssn_digits")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("_person").alias("n_people"))
            .filter(F.col("n_people") >= 2))


def age_birth_mismatch(personnel: DataFrame) -> DataFrame:
    """Records whose stated age differs from the completed years at signing."""
    age_text = strip_ws("age")
    recs = (well_formed(personnel)
            .select("record_no", us_date("birth_date").alias("_b"), us_date("signed_date").alias("_s"),
                    F.when(age_text.rlike(r"^[+-]?[0-9]+$"), age_text.try_cast("int")).alias("age"))
            .filter(F.col("_b").isNotNull() & F.col("_s").isNotNull() & F.col("age").isNotNull()))
    return (recs.withColumn("computed_age", completed_years("_b", "_s").cast("int"))
            .filter(F.col("age") != F.col("computed_age"))
            .select("record_no", "age", "computed_age"))


def personnel_quality_report(personnel: DataFrame) -> DataFrame:
    """Missing, blank and distinct values of every text column over all sheet rows.

    Values are counted per (column, value) first, so each column's distinct
    count is a sum over an already reduced histogram.
    """
    long = personnel.select(*PERSONNEL_TEXT_COLUMNS).unpivot(
        [], PERSONNEL_TEXT_COLUMNS, "column_name", "value")
    hist = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    v = F.col("value")
    missing = v.isNull() | (v == "")
    blank = ~missing & v.rlike(r"^\s+$")
    return (hist.groupBy("column_name")
            .agg(F.sum("_c").cast("long").alias("n_rows"),
                 F.coalesce(F.sum(F.when(missing, F.col("_c"))), F.lit(0)).cast("long")
                 .alias("n_missing"),
                 F.coalesce(F.sum(F.when(blank, F.col("_c"))), F.lit(0)).cast("long")
                 .alias("n_blank"),
                 F.count_if(~missing).alias("n_distinct")))


def headcount_by_state_status(personnel: DataFrame) -> DataFrame:
    """Forms (one per file name) per state and citizenship checkbox."""
    kept = kept_records(personnel)
    return (kept.groupBy(F.upper(strip_ws("state")).alias("state"),
                         status_code("status").alias("status_code"))
            .agg(F.count(F.lit(1)).alias("n_forms"),
                 F.count_if(~status_matched("status")).alias("n_unmatched")))


def employee_master(personnel: DataFrame) -> DataFrame:
    """Employee master keyed by normalized email: the latest record and its version count."""
    recs = (well_formed_stored(personnel).withColumn("email_key", email_key("email"))
            .filter(F.col("email_key") != ""))
    return (recs.groupBy("email_key")
            .agg(F.max(F.struct("record_no", "first_name", "last_name", "status")).alias("_l"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select("email_key", F.col("_l.record_no").alias("record_no"),
                    F.col("_l.first_name").alias("first_name"),
                    F.col("_l.last_name").alias("last_name"), F.col("_l.status").alias("status"),
                    "n_versions"))


def employee_identity_clusters(personnel: DataFrame) -> DataFrame:
    """Connected components of records linked by shared email or SSN.

    Links are never materialized as pairs.  Every shared key is a hub: each
    round, every key takes the smallest label among its records (one partial
    aggregation per key kind), every record takes the smallest label among
    its keys, and then the label of its label (pointer jumping).  Labels are
    always record numbers of the same component and only decrease; the loop
    stops when a round changes none.  The lineage is cut with ``checkpoint()``
    every round so that a lost executor recomputes one round, not the whole
    history.
    """
    spark = personnel.sparkSession
    ensure_checkpoint_dir(spark)
    recs = (well_formed(personnel)
            .select("record_no",
                    F.when(email_key("email") != "", email_key("email")).alias("k_email"),
                    ssn_digits().alias("k_ssn"))
            .withColumn("label", F.col("record_no")))
    recs = recs.checkpoint()
    while True:
        by_email = (recs.filter(F.col("k_email").isNotNull()).groupBy("k_email")
                    .agg(F.min("label").alias("l_email")))
        by_ssn = (recs.filter(F.col("k_ssn").isNotNull()).groupBy("k_ssn")
                  .agg(F.min("label").alias("l_ssn")))
        # Records without a key join on their own number, which spreads them and matches nothing.
        own = F.concat(F.lit("no key of "), F.col("record_no"))
        hop = (recs.join(by_email.withColumnRenamed("k_email", "_email"), F.coalesce("k_email", own) == F.col("_email"), "left")
               .join(by_ssn.withColumnRenamed("k_ssn", "_ssn"), F.coalesce("k_ssn", own) == F.col("_ssn"), "left")
               .select("record_no", "k_email", "k_ssn", F.col("label").alias("old"),
                       F.least("label", "l_email", "l_ssn").alias("label")))
        # Pointer jumping: a record also takes its label's label, so a long
        # chain of links collapses in a logarithmic number of rounds.
        parents = hop.select(F.col("record_no").alias("label"), F.col("label").alias("_up"))
        nxt = (hop.join(parents, "label", "left")
               .select("record_no", "k_email", "k_ssn", "old",
                       F.least("label", "_up").alias("label")))
        nxt = nxt.checkpoint()
        changed = nxt.filter(F.col("label") != F.col("old")).limit(1).count()
        recs = nxt.drop("old")
        if changed == 0:
            break
    sizes = recs.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return recs.join(sizes, "label").select("record_no", F.col("label").alias("cluster_id"),
                                            "cluster_size")


# Entries that every employment form needs, in the order in which they are reported.
REQUIRED_ENTRIES = ["last_name", "first_name", "street", "city", "state", "zip", "birth_date", "status", "signature", "signed_date"]


def form_completeness_check(personnel: DataFrame) -> DataFrame:
    """Forms that lack required entries, by the record that each form was made from.

    A status that matched no rule counts as missing, because its checkbox was then only assumed.  Permanent residents
    also need their A-number, and workers authorized until a date one document of three.
    """
    missing = lambda name: F.coalesce(strip_ws(name), F.lit("")) == ""
    code = status_code("status")
    lacking = [F.when(missing(name) | (~status_matched("status") if name == "status" else F.lit(False)), name) for name in REQUIRED_ENTRIES]
    lacking.append(F.when((code == "CB_3") & missing("a_number"), "a_number"))
    no_document = missing("a_number") & missing("i94_number") & (missing("passport") | missing("country"))
    lacking.append(F.when((code == "CB_4") & no_document, "document"))
    return (kept_records(personnel).select("file_name", F.col("record_no").alias("row_id"), code.alias("status_code"), F.array_compact(F.array(*lacking)).alias("lacking"))
            .where(F.size("lacking") > 0)
            .select("file_name", "row_id", "status_code", F.size("lacking").alias("n_missing"), F.array_join("lacking", ", ").alias("missing")))


def personnel_sheet_changes(records: DataFrame, files: DataFrame, personnel: DataFrame) -> DataFrame:
    """Differences between the sheets that teams delivered and the central personnel table, by email address.

    ``records`` are the split records of ``files``.  Of each side the newest record of an address counts.  Columns that
    the delivering file lacks are not compared.
    """
    cells = lambda: F.struct(*PERSONNEL_TEXT_COLUMNS)
    keyed = lambda rows: rows.withColumn("email_key", email_key("email")).where("email_key != ''")
    loads = files.select("path", "loaded_at")
    named = records.where("problem IS NULL").select("path", "record_no", "names", *[cell_named(name).alias(name) for name in PERSONNEL_TEXT_COLUMNS])
    delivered = keyed(named.join(loads, "path")).groupBy("email_key").agg(
        F.max_by(F.struct(cells().alias("cells"), "names"), F.struct("loaded_at", "path", "record_no")).alias("new"))
    central = keyed(well_formed(personnel)).groupBy("email_key").agg(F.max_by(cells(), "record_no").alias("old"))

    nothing = F.lit(None).cast("string")
    change = lambda kind, column=F.lit(""), old=nothing, new=nothing: F.struct(
        F.lit(kind).alias("change"), column.alias("column_name"), old.alias("old_value"), new.alias("new_value"))
    compared = F.array(*[F.when(F.array_contains("new.names", name) & (F.col(f"old.{name}") != F.col(f"new.cells.{name}")),
                                change("changed", F.lit(name), F.col(f"old.{name}"), F.col(f"new.cells.{name}"))) for name in PERSONNEL_TEXT_COLUMNS])
    changes = (F.when(F.col("old").isNull(), F.array(change("added"))).when(F.col("new").isNull(), F.array(change("missing")))
               .otherwise(F.array_compact(compared)))
    return delivered.join(central, "email_key", "full").select("email_key", F.inline(changes))
