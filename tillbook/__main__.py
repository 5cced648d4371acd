"""Command line: list the reports or run one over a folder of tables.

    python -m tillbook list
    python -m tillbook run product_profit --tables /data/backoffice --out /data/reports/profit
    python -m tillbook run customer_rfm_scores --tables /data/backoffice --out /tmp/rfm --format csv
"""

from __future__ import annotations

import argparse
import inspect

from tillbook.operators import forms as form_ops
from tillbook.operators import payroll as payroll_ops
from tillbook.operators import directory, forecasts, paperwork, personnel_checks, receivables, schedules, share, sketches, suggestions
from tillbook.operators import retail as retail_ops
from tillbook.operators import workforce as workforce_ops
from tillbook.plans import forms, payroll, retail, sheets, workforce
from tillbook.session import build_session
from tillbook.sources import attendance, personnel, share as share_src
from tillbook.sources import retail as retail_src
from tillbook.streaming import jobs

_MODULES = (forms, payroll, retail, sheets, workforce, jobs)
_DESCRIBED = (form_ops, payroll_ops, personnel_checks, share, sketches, retail_ops, workforce_ops,
              directory, forecasts, paperwork, receivables, schedules, suggestions,
              attendance, personnel, share_src, retail_src)


def describe(name: str, fn) -> str:
    """First docstring line of the report, or of the operator it runs."""
    for candidate in (fn, *[getattr(m, name, None) for m in _DESCRIBED]):
        if candidate is None:
            continue
        doc = (candidate.__doc__ or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def reports() -> dict[str, object]:
    """Every report function ``(spark, tables_dir) -> DataFrame``, by name."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "base_dir"]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its rows")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    found = reports()
    if args.command == "list":
        for name in sorted(found):
            print(f"{name}\t{describe(name, found[name])}")
        return
    if args.report not in found:
        parser.error(f"unknown report {args.report!r}; see 'python -m tillbook list'")
    spark = build_session()
    df = found[args.report](spark, args.tables)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
