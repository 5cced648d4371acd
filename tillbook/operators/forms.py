"""Employment-form (I-9) jobs: from personnel records to form-data payloads.

The form is described once, as data (``BASE_FIELDS`` and ``STATUS_FIELDS``):
position, literal form-field name and the expression giving its value.  The
same description produces the field rows, the payload documents and the
per-record checks, so they can never disagree.  Everything here is a narrow
projection of each record except the file-name collision step, which is one
aggregation by file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.status import status_code, status_matched
from tillbook.functions.text import (blank_if_null, compact_date, fdf_escape, form_file_name,
                                     phone_digits, strip_hyphens)
from tillbook.operators.common import sorted_positions
from tillbook.sources.personnel import EXPECTED_CELLS, row_problem, well_formed, well_formed_stored
from tillbook.sources.tables import PERSONNEL_TEXT_COLUMNS

# Form-data document framing: header before the fields, trailer after them.
FDF_HEADER = "%FDF-1.2\n1 0 obj\n<<\n/FDF\n<<\n/Fields [\n"
FDF_TRAILER = "]\n>>\n>>\nendobj\ntrailer\n\n<<\n/Root 1 0 R\n>>\n%%EOF"


def _c(name: str) -> Column:
    return F.col(name)


# Base fields of the form: (position, literal field name, value).  The field
# names are the form's own, including the three-y ending of position 15.
BASE_FIELDS = [
    (1, "Last Name (Family Name)", lambda: _c("last_name")),
    (2, "First Name Given Name", lambda: _c("first_name")),
    (3, "Employee Middle Initial (if any)", lambda: _c("middle_initial")),
    (4, "Employee Other Last Names Used (if any)", lambda: _c("other_last_names")),
    (5, "Address Street Number and Name", lambda: _c("street")),
    (6, "Apt Number (if any)", lambda: _c("apt")),
    (7, "City or Town", lambda: _c("city")),
    (8, "State", lambda: _c("state")),
    (9, "ZIP Code", lambda: _c("zip")),
    (10, "Date of Birth mmddyyyy", lambda: compact_date("birth_date")),
    (11, "US Social Security Number", lambda: strip_hyphens("ssn")),
    (12, "Employees E-mail Address", lambda: _c("email")),
    (13, "Telephone Number", lambda: phone_digits("phone")),
    (14, "Signature of Employee", lambda: _c("signature")),
    (15, "Today's Date mmddyyy", lambda: compact_date("signed_date")),
]

# Status-dependent fields: (position, field name or None for the checkbox
# itself, value, condition on the status code column ``_code``).
STATUS_FIELDS = [
    (16, None, lambda: F.lit("On"), lambda code: F.lit(True)),
    (17, "3 A lawful permanent resident Enter USCIS or ANumber", lambda: _c("a_number"),
     lambda code: code == "CB_3"),
    (18, "USCIS ANumber", lambda: _c("a_number"), lambda code: code == "CB_4"),
    (19, "Form I94 Admission Number", lambda: _c("i94_number"), lambda code: code == "CB_4"),
    (20, "Foreign Passport Number and Country of IssuanceRow1",
     lambda: F.when(_c("passport") != "", F.concat(_c("passport"), F.lit(", "), _c("country")))
     .otherwise(F.lit("")),
     lambda code: code == "CB_4"),
    (21, "Exp Date mmddyyyy", lambda: compact_date("expiry_date"), lambda code: code == "CB_4"),
]


def _field_structs(base: bool = True, status: bool = True) -> list[Column]:
    """(pos, field, value) structs for every form field of a record; '' means absent."""
    out = []
    if base:
        for pos, name, value in BASE_FIELDS:
            out.append(F.struct(F.lit(pos).alias("pos"), F.lit(name).alias("field"),
                                blank_if_null(value()).alias("value")))
    if status:
        code = F.col("_code")
        for pos, name, value, cond in STATUS_FIELDS:
            field = code if name is None else F.lit(name)
            out.append(F.struct(F.lit(pos).alias("pos"), field.alias("field"),
                                F.when(cond(code), blank_if_null(value())).otherwise(F.lit(""))
                                .alias("value")))
    return out


def with_status(records: DataFrame) -> DataFrame:
    return records.withColumn("_code", status_code("status"))


def status_classify(personnel: DataFrame) -> DataFrame:
    """Checkbox code and whether a rule matched, for every sheet record."""
    return personnel.select("record_no", status_code("status").alias("status_code"),
                            status_matched("status").alias("status_matched"))


def personnel_contact_clean(personnel: DataFrame) -> DataFrame:
    """Phone, SSN and slash dates of well-formed records in the form's compact shapes."""
    return well_formed(personnel).select(
        "record_no",
        phone_digits("phone").alias("phone_clean"),
        strip_hyphens("ssn").alias("ssn_clean"),
        compact_date("birth_date").alias("birth_compact"),
        compact_date("signed_date").alias("signed_compact"),
        compact_date("expiry_date").alias("expiry_compact"))


def _field_rows(records: DataFrame, base: bool, status: bool) -> DataFrame:
    fields = F.filter(F.array(*_field_structs(base, status)), lambda f: f["value"] != "")
    return (with_status(records)
            .select("record_no", F.inline(fields))
            .select("record_no", F.col("pos").cast("int").alias("pos"), "field", "value"))


def form_base_fields(personnel: DataFrame) -> DataFrame:
    """Non-empty base fields (positions 1-15) of each well-formed record."""
    return _field_rows(well_formed(personnel), base=True, status=False)


def form_status_fields(personnel: DataFrame) -> DataFrame:
    """Checkbox and conditional immigration fields (positions 16-21)."""
    return _field_rows(well_formed(personnel), base=False, status=True)


def form_field_rows(personnel: DataFrame) -> DataFrame:
    """All non-empty form fields of each well-formed record, one row per field."""
    return _field_rows(well_formed(personnel), base=True, status=True)


def payload_column() -> Column:
    """The form-data document of a record (needs ``_code``).

    The non-empty fields are gathered first, so each value is computed once.
    """
    fields = F.filter(F.array(*_field_structs()), lambda f: f["value"] != "")
    lines = F.transform(fields, lambda f: F.concat(F.lit("<< /T ("), f["field"], F.lit(") /V ("),
                                                   fdf_escape(f["value"]), F.lit(") >>\n")))
    return F.concat(F.lit(FDF_HEADER), F.array_join(lines, ""), F.lit(FDF_TRAILER))


def form_payloads(personnel: DataFrame) -> DataFrame:
    """One form-data document per well-formed record."""
    return with_status(well_formed(personnel)).select("record_no",
                                                      payload_column().alias("payload"))


def normalize_phones(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each phone column by its digits (and '+' signs when it starts with '+')."""
    return df.withColumns({c: phone_digits(blank_if_null(c)) for c in cols})


def normalize_ssns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each SSN column by the value without hyphens."""
    return df.withColumns({c: strip_hyphens(blank_if_null(c)) for c in cols})


def compact_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each ``m/d/y`` date column by its ``mmddy`` form; other shapes stay."""
    return df.withColumns({c: compact_date(blank_if_null(c)) for c in cols})


def status_checkbox(personnel: DataFrame) -> DataFrame:
    """The four citizenship checkboxes of each well-formed record: exactly one is 'On'."""
    code = status_code("status")
    return well_formed(personnel).select(
        "record_no", code.alias("status_code"),
        *[F.when(code == f"CB_{i}", F.lit("On")).otherwise(F.lit("")).alias(f"cb_{i}")
          for i in range(1, 5)])


def resident_fields(personnel: DataFrame) -> DataFrame:
    """The permanent-resident A-number, emitted for checkbox CB_3 only ('' otherwise)."""
    code = status_code("status")
    return well_formed(personnel).select(
        "record_no", F.when(code == "CB_3", F.col("a_number")).otherwise(F.lit(""))
        .alias("resident_a_number"))


def authorized_fields(personnel: DataFrame) -> DataFrame:
    """A-number, I-94 number and compacted expiry, emitted for checkbox CB_4 only."""
    cb4 = status_code("status") == "CB_4"
    return well_formed(personnel).select(
        "record_no",
        F.when(cb4, F.col("a_number")).otherwise(F.lit("")).alias("work_a_number"),
        F.when(cb4, F.col("i94_number")).otherwise(F.lit("")).alias("work_i94"),
        F.when(cb4, compact_date("expiry_date")).otherwise(F.lit("")).alias("work_expiry"))


def passport_field(personnel: DataFrame) -> DataFrame:
    """``passport, country`` for CB_4 records with a passport ('' otherwise)."""
    cb4 = status_code("status") == "CB_4"
    has = F.col("passport") != ""
    return well_formed(personnel).select(
        "record_no",
        F.when(cb4 & has, F.concat(F.col("passport"), F.lit(", "), F.col("country")))
        .otherwise(F.lit("")).alias("work_passport"))


def form_file_names(personnel: DataFrame) -> DataFrame:
    """The output file name of each well-formed record."""
    return well_formed(personnel).select("record_no", form_file_name().alias("file_name"))


def form_latest_per_file(personnel: DataFrame) -> DataFrame:
    """Per output file name: the record kept (last in sheet order) and how many collided."""
    return (well_formed(personnel)
            .select(form_file_name().alias("file_name"), "record_no")
            .groupBy("file_name")
            .agg(F.max("record_no").alias("kept_record_no"),
                 F.count(F.lit(1)).alias("n_records")))


def form_outcomes(personnel: DataFrame) -> DataFrame:
    """Per sheet record: could a form be produced, and if not, why."""
    return personnel.select("record_no",
                            (F.col("n_cells") == EXPECTED_CELLS).alias("ok"),
                            row_problem().alias("reason"))


def form_run_summary(personnel: DataFrame) -> DataFrame:
    """Records read, records rejected and distinct forms produced (one row)."""
    ok = F.col("n_cells") == EXPECTED_CELLS
    return personnel.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~ok).alias("rejected"),
        F.count_distinct(F.when(ok, form_file_name())).alias("forms"))


def form_manifest(personnel: DataFrame) -> DataFrame:
    """Distinct form file names with their 1-based place in code-point order."""
    names = well_formed(personnel).select(form_file_name().alias("file_name")).distinct()
    return sorted_positions(names, [F.col("file_name")]).select(
        F.col("pos").cast("long").alias("pos"), "file_name")


def escape_field_values(personnel: DataFrame) -> DataFrame:
    """Every sheet cell holding a backslash or parenthesis, with its escaped form."""
    cells = personnel.select("record_no",
                             *[blank_if_null(c).alias(c) for c in PERSONNEL_TEXT_COLUMNS])
    long = cells.unpivot(["record_no"], PERSONNEL_TEXT_COLUMNS, "column_name", "value")
    return (long.filter(F.col("value").rlike(r"[\\()]"))
            .select("record_no", "column_name", "value", fdf_escape("value").alias("escaped")))


def form_run(personnel: DataFrame) -> DataFrame:
    """One form per output file name: the last record in sheet order wins.

    Output: file_name, row_id (kept record_no), n_records (records with that
    name), status_code, status_matched and the payload of the kept record.
    The collision step aggregates only (file_name, record_no); payloads are
    rendered for the kept records alone after joining back on record_no.
    """
    records = well_formed(personnel).withColumn("file_name", form_file_name())
    kept = (records.groupBy("file_name")
            .agg(F.max("record_no").alias("row_id"), F.count(F.lit(1)).alias("n_records")))
    winners = records.join(kept.select("row_id", "n_records"),
                           records["record_no"] == kept["row_id"], "inner")
    return with_status(winners).select(
        "file_name", "row_id", "n_records",
        F.col("_code").alias("status_code"),
        status_matched("status").alias("status_matched"),
        payload_column().alias("payload"))


def kept_records(personnel: DataFrame) -> DataFrame:
    """Well-formed records (cells as stored) that win their file name (greatest record_no)."""
    records = well_formed_stored(personnel).withColumn("file_name", form_file_name())
    kept = records.groupBy("file_name").agg(F.max("record_no").alias("record_no"))
    return records.join(kept.select("record_no"), "record_no", "left_semi")
