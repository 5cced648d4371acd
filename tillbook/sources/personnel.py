"""Personnel sheet: well-formed records as text, malformed rows quarantined.

A sheet row is well formed when it had exactly 25 cells.  Short rows would
shift or lose cells and long rows were cut, so both are set aside with a
reason instead of producing a form from misplaced values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import blank_if_null
from tillbook.sources.tables import PERSONNEL_TEXT_COLUMNS

EXPECTED_CELLS = 25


def row_problem(n_cells="n_cells"):
    """NULL for a well-formed row, else 'short row' or 'long row'."""
    n = F.col(n_cells)
    return (F.when(n < EXPECTED_CELLS, F.lit("short row"))
            .when(n > EXPECTED_CELLS, F.lit("long row")))


def well_formed(personnel: DataFrame) -> DataFrame:
    """Well-formed records keyed by ``record_no`` with every missing cell as ''.

    Columns are selected by name, so the physical column order of the source
    does not matter.  Values are otherwise kept exactly (no trimming).
    """
    return (personnel
            .filter(F.col("n_cells") == EXPECTED_CELLS)
            .select("record_no", *[blank_if_null(c).alias(c) for c in PERSONNEL_TEXT_COLUMNS]))


def well_formed_stored(personnel: DataFrame) -> DataFrame:
    """Well-formed records with their cells exactly as stored (NULL stays NULL)."""
    return personnel.filter(F.col("n_cells") == EXPECTED_CELLS).drop("n_cells")


def personnel_scan(personnel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the sheet into (records, quarantine).

    records: ``row_id`` (= record_no) and the 25 text columns, '' for missing.
    quarantine: ``record_no, reason`` for rows with a wrong number of cells.
    """
    records = well_formed(personnel).withColumnRenamed("record_no", "row_id")
    quarantine = (personnel
                  .select("record_no", row_problem().alias("reason"))
                  .filter(F.col("reason").isNotNull()))
    return records, quarantine
