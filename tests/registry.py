"""Query name -> library function, found by name in the job modules."""

import inspect

from tillbook.plans import forms, payroll, retail, sheets, workforce
from tillbook.streaming import jobs


def query_functions():
    out = {}
    for m in (forms, payroll, retail, sheets, workforce, jobs):
        for n, f in inspect.getmembers(m, inspect.isfunction):
            if f.__module__ == m.__name__ and not n.startswith("_"):
                out[n] = f
    return out
