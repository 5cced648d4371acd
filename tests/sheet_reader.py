"""A plain character-by-character CSV reader and the shops' answers in plain Python, to compare with."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation


def read_records(text):
    records, cells, cell, at, fresh = [], [], "", 0, True
    start = 0
    while at <= len(text):
        mark = text[at:at + 1]
        if fresh and mark == '"':
            at += 1
            while at < len(text) and (text[at] != '"' or text[at + 1:at + 2] == '"'):
                cell += text[at]
                at += 2 if text[at] == '"' else 1
            at, fresh = at + 1, False
            if at > len(text):
                at = len(text)
            continue
        if mark in (",", "", "\n") or text[at:at + 2] == "\r\n":
            cells.append(cell)
            cell, fresh = "", True
            if mark != ",":
                if at > start:
                    records.append(cells)
                cells = []
                at += mark == "\r"
                start = at + 1
            at += 1
            continue
        cell, fresh, at = cell + mark, False, at + 1
    return records


def decode(content):
    try:
        return bytes(content).decode()
    except UnicodeDecodeError:
        return None


def rows_by_header(content):
    """(number, row as a dict) of the records that are as long as the header."""
    records = read_records(decode(content))
    header = records[0] if records else []
    return [(k, dict(zip(header, cells))) for k, cells in enumerate(records) if k and len(cells) == len(header)]


def whole(text):
    text = (text or "").strip()
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else None


def money(text):
    try:
        return Decimal((text or "").strip()).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


def day(text):
    try:
        return dt.datetime.strptime((text or "").strip(), "%Y-%m-%d").date()
    except ValueError:
        return None


def answers(files):
    """{(shop, question): (answer, n_items)} of {path: content}."""
    out = {}
    for path in files:
        if not path.endswith("/orders.csv"):
            continue
        shop = path.rsplit("/", 1)[0]
        sheets = {name: rows_by_header(files[f"{shop}/{name}.csv"]) for name in ("products", "inventory", "customers", "orders", "order_items")
                  if f"{shop}/{name}.csv" in files and decode(files[f"{shop}/{name}.csv"]) is not None}
        rows = lambda name: [row for _, row in sheets[name]]
        orders = [r for r in rows("orders") if whole(r.get("order_id")) is not None] if "orders" in sheets else []
        found = {}
        if {"inventory", "orders", "order_items"} <= sheets.keys():
            ids = {whole(r["order_id"]) for r in orders}
            days = [d for r in orders if (d := day(r.get("order_date")))]
            units = {}
            for r in rows("order_items"):
                if r["product_id"] and whole(r["quantity"]) is not None and whole(r["order_id"]) in ids:
                    units[r["product_id"]] = units.get(r["product_id"], 0) + whole(r["quantity"])
            stock = {r["product_id"]: r for r in rows("inventory") if r["product_id"]}
            due = []
            for product, r in stock.items():
                left, point = whole(r["quantity_in_stock"]), whole(r["reorder_point"])
                if left is not None and point is not None:
                    span = (max(days) - min(days)).days + 1 if days else None
                    if left <= point or span and (left - point) * span <= 7 * units.get(product, 0):
                        due.append(product)
            found[1] = sorted(due)
        if {"products", "order_items"} <= sheets.keys():
            cost = {r["product_id"]: money(r["unit_cost"]) for r in rows("products") if r["product_id"]}
            profit = {}
            for r in rows("order_items"):
                n, price, unit_cost = whole(r["quantity"]), money(r["unit_price"]), cost.get(r["product_id"])
                if None not in (n, price, unit_cost):
                    profit[r["product_id"]] = profit.get(r["product_id"], 0) + n * (price - unit_cost)
            found[2] = sorted(profit, key=lambda p: (-profit[p], p))[:3]
        if {"customers", "orders"} <= sheets.keys():
            names = {whole(r["customer_id"]): r["name"] for r in rows("customers") if whole(r["customer_id"]) is not None}
            pending = {whole(r["customer_id"]) for r in orders if r["payment_status"].strip().upper() == "PENDING"}
            found[3] = [name for name, _ in sorted((names[c], c) for c in pending if c in names)]
        for question in (1, 2, 3):
            items = found.get(question)
            out[shop, question] = (None, None) if items is None else (", ".join(items), len(items))
    return out
