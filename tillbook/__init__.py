"""tillbook: Spark jobs for the back office of a coffee-shop company.

The package turns raw back-office tables (personnel sheets, order feeds and
lines, payroll sheets, attendance punches, on-call rosters and a shared file
folder) into clean tables, employment-form payloads and reports.  Every job is
a DataFrame plan built from native Spark expressions so that Catalyst can
prune, push down and plan the work on a cluster.

Layout:

* ``tillbook.sources``   - declared schemas, table readers, scans with quarantine
* ``tillbook.functions`` - column expressions (text normalization, date parsing)
* ``tillbook.operators`` - DataFrame -> DataFrame jobs (forms, retail, payroll, ...)
* ``tillbook.plans``     - runnable jobs taking a table folder: one function per report
* ``tillbook.streaming`` - Structured Streaming loaders that keep tables current
"""

__version__ = "0.1.0"
