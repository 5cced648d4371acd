"""Small tables built in the tests (all people, numbers and texts are made up)."""

import datetime as dt
from decimal import Decimal

from tillbook.sources.tables import PERSONNEL_TEXT_COLUMNS, SCHEMAS


def personnel(spark, rows):
    """rows: dicts with record_no and any text cells; n_cells defaults to 25."""
    out = []
    for r in rows:
        out.append((r["record_no"], *[r.get(c) for c in PERSONNEL_TEXT_COLUMNS], r.get("n_cells", 25)))
    return spark.createDataFrame(out, SCHEMAS["personnel"])


def filled(record_no, status, **extra):
    """A record with every cell filled (made-up values)."""
    base = {c: f"v{record_no}_{c}" for c in PERSONNEL_TEXT_COLUMNS}
    base.update(record_no=record_no, status=status, passport="X1", country="Utopia",
                expiry_date="1/2/2030", birth_date="3/9/1990", signed_date="4/5/2025",
                phone="+1 (202) 555-0101", ssn="000-12-3456")
    base.update(extra)
    return base


def orders(spark, rows):
    return spark.createDataFrame(
        [(o, c, d if isinstance(d, dt.date) else dt.date.fromisoformat(d), s,
          None if t is None else Decimal(t), u if isinstance(u, dt.datetime) else dt.datetime.fromisoformat(u))
         for o, c, d, s, t, u in rows], SCHEMAS["shop_orders"])


def lines(spark, rows):
    return spark.createDataFrame(
        [(o, n, p, q, None if up is None else Decimal(up)) for o, n, p, q, up in rows],
        SCHEMAS["order_lines"])
