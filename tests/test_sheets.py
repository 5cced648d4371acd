"""Raw CSV files in a table: splitting, binding by header, quarantine and the shops' answers (all contents are made up)."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sheet_reader import answers, decode, read_records, rows_by_header
from tillbook.operators.shops import shop_answers
from tillbook.operators.share import share_word_index
from tillbook.plans.sheets import personnel_sheet_changes, personnel_sheet_import, run_personnel_import, run_shop_answers, shop_export_answers
from tillbook.sources.sheets import sheet_records, split_cells, split_records
from tillbook.sources.tables import PERSONNEL_TEXT_COLUMNS, SCHEMAS


def sheet_files(spark, contents):
    rows = [(path, dt.datetime(2025, 1, 1), text if isinstance(text, bytes) else text.encode()) for path, text in contents.items()]
    return spark.createDataFrame(rows, SCHEMAS["sheet_files"])


def parsed(spark, texts):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    cells = rows.select("id", F.transform(split_records(F.col("text")), split_cells).alias("records")).collect()
    return {r.id: r.records for r in cells}


def test_records_and_cells_of_every_kind(spark):
    cases = {
        'a,b\nc,d\n': [["a", "b"], ["c", "d"]],
        'a,b\r\n\r\n\n c ,\r\n': [["a", "b"], [" c ", ""]],
        '"x, ""y""\nz",1': [['x, "y"\nz', "1"]],
        '"shut" after,b"c"\n': [["shut after", 'b"c"']],
        '"shut"x"y",1\n': [['shutx"y"', "1"]],
        'a,"open\nb,c\n': [["a", "open\nb,c\n"]],
        '""\n,\n': [[""], ["", ""]],
        'lone\rreturn,\r\n': [["lone\rreturn", ""]],
        '"': [[""]],
        "": [],
        '"' + "long, " * 200_000 + '""end"' + ",x" * 3000: [["long, " * 200_000 + '"end'] + ["x"] * 3000],
    }
    found = parsed(spark, list(cases))
    for k, (text, records) in enumerate(cases.items()):
        assert found[k] == records, text[:40]
        assert read_records(text) == records, text[:40]


def test_splitting_equals_a_plain_reader(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice('ab,,""\n\n\r é') for _ in range(pick.randint(0, 30))) for _ in range(2000)]
    found = parsed(spark, texts)
    for k, text in enumerate(texts):
        assert found[k] == read_records(text), repr(text)


def test_damaged_records_keep_their_number_and_go_to_the_quarantine(spark):
    files = sheet_files(spark, {"a/personnel.csv": "role,name,unknown\nCook,Ann,1\nshort\n\nlong,a,b,c\nChef,,2", "b/personnel.csv": b"name\n\xff\n", "c/personnel.csv": "name\n"})
    rows = {(r.path[0], r.record_no): (r.problem, r.cells) for r in sheet_records(files).collect()}
    assert rows == {("a", 1): (None, ["Cook", "Ann", "1"]), ("a", 2): ("short record", ["short"]), ("a", 3): ("long record", ["long", "a", "b", "c"]),
                    ("a", 4): (None, ["Chef", "", "2"]), ("b", None): ("not UTF-8", None)}


def test_import_writes_records_and_quarantine(spark, scratch):
    contents = {"s/Admin/t/personnel.csv": 'role,name\n"Cook\nand chef",Ann\nshort\n', "s/other.csv": "role,name\nx,y\n", "t/personnel.csv": b"\xc3"}
    sheet_files(spark, contents).write.parquet(f"{scratch}/sheet_files.parquet")
    rows = run_personnel_import(spark, scratch, f"{scratch}/out").collect()
    assert [(r.path, r.record_no, r.role, r.name, r.email) for r in rows] == [("s/Admin/t/personnel.csv", 1, "Cook\nand chef", "Ann", "")]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == {
        ("s/Admin/t/personnel.csv", 2, "short record"), ("t/personnel.csv", None, "not UTF-8")}


def shop(**changes):
    files = {
        "products": "product_id,name,unit_cost\nP1,One,1\nP1,One again,9\nP2,Two,2\nP3,Three,\n,none,1\n",
        "inventory": "product_id,quantity_in_stock,reorder_point\nP1,100,1\nP2, 13 ,5\nP3,5,5\nP4,,5\nP5,9,x\n",
        "customers": 'customer_id,name,email\n1,Old,\n1,"Ann, A.",\n2,Ben,\n3,Cy,\nx,Dee,\n',
        "orders": "order_id,customer_id,order_date,payment_status,total_amount\n1,1,2025-01-01,paid,\n1,1,2025-01-07, Pending,\n2,3,2025-01-02,PAID,\n,2,2025-03-01,PENDING,\n",
        "order_items": "order_id,product_id,quantity,unit_price\n1,P1,3,10\n1,P1,3,10\n1,P2,8,3\n9,P2,100,3\n1,P3,1,5\n",
    }
    return {name: text for name, text in (files | changes).items() if text is not None}


def test_answers_of_shops_with_missing_and_damaged_files(spark, scratch):
    shops = {"s/whole": shop(), "s/no-stock": shop(inventory=None), "s/unreadable": shop(orders=b"\xff"), "s/empty": shop(order_items="", orders="order_id,order_date\n", customers=""),
             "s/closed": shop(orders=None)}
    contents = {f"{folder}/{name}.csv": text for folder, files in shops.items() for name, text in files.items()}
    sheet_files(spark, contents).write.parquet(f"{scratch}/sheet_files.parquet")
    rows = {(r.shop, r.question_no): (r.answer, r.n_items) for r in run_shop_answers(spark, scratch, f"{scratch}/out").collect()}
    assert rows == {
        ("s/whole", 1): ("P2, P3", 2), ("s/whole", 2): ("P2, P1", 2), ("s/whole", 3): ("Ann, A.", 1),
        ("s/no-stock", 1): (None, None), ("s/no-stock", 2): ("P2, P1", 2), ("s/no-stock", 3): ("Ann, A.", 1),
        ("s/unreadable", 1): (None, None), ("s/unreadable", 2): ("P2, P1", 2), ("s/unreadable", 3): (None, None),
        ("s/empty", 1): ("P3", 1), ("s/empty", 2): ("", 0), ("s/empty", 3): ("", 0)}
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1


def test_no_files_give_no_answers(spark):
    files = sheet_files(spark, {"a": ""}).limit(0)
    assert shop_answers(files, sheet_records(files)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_files_equal_plain_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    files = {r.path: r.content for r in spark.read.parquet(f"{tables}/sheet_files.parquet").collect()}
    found = {(r.shop, r.question_no): (r.answer, r.n_items) for r in shop_export_answers(spark, tables).collect()}
    assert found == answers(files)
    people = {tuple(r) for r in personnel_sheet_import(spark, tables).collect()}
    assert people == {(path, number, *[row.get(name, "") for name in PERSONNEL_TEXT_COLUMNS]) for path, content in files.items()
                      if path.endswith("/personnel.csv") and decode(content) is not None for number, row in rows_by_header(content)}


def newest_by_email(rows):
    """The record with the greatest place of each e-mail address."""
    out = {}
    for place, row in sorted(rows, key=lambda r: r[0]):
        if key := (row.get("email") or "").strip().lower():
            out[key] = row
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sheet_changes_equal_plain_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    files = [r for r in spark.read.parquet(f"{tables}/sheet_files.parquet").collect() if r.path.endswith("/personnel.csv") and decode(r.content) is not None]
    new = newest_by_email([((f.loaded_at, f.path, number), row) for f in files for number, row in rows_by_header(f.content)])
    central = spark.read.parquet(f"{tables}/personnel.parquet").where("n_cells = 25").collect()
    old = newest_by_email([(r.record_no, {name: r[name] or "" for name in PERSONNEL_TEXT_COLUMNS}) for r in central])
    expected = {(key, "added", "", None, None) for key in new.keys() - old.keys()} | {(key, "missing", "", None, None) for key in old.keys() - new.keys()}
    expected |= {(key, "changed", name, old[key][name], new[key][name]) for key in new.keys() & old.keys()
                 for name in PERSONNEL_TEXT_COLUMNS if name in new[key] and new[key][name] != old[key][name]}
    found = personnel_sheet_changes(spark, tables).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_word_index_of_notes_and_boards(spark):
    board = '{"space": {}, "artifacts": [{"description": "<p>Buy<b>Milk</b></p>"}, {"description": null}, {"description": "milk 2"}]}'
    files = {"a/x.md": "Milk, milk! naïve café 3rd_İ", "b.whiteboard": board, "c.whiteboard": '{"artifacts": "milk"}', "d.txt": b"milk \xff", "e.txt": "", "f/x.md": "Milk"}
    rows = [(path, dt.datetime(2025, 1, 1), text if isinstance(text, bytes) else text.encode()) for path, text in files.items()]
    found = {(r.word, r.path): (r.n_occurrences, r.n_files) for r in share_word_index(spark.createDataFrame(rows, SCHEMAS["share_files"])).collect()}
    assert found == {("milk", "a/x.md"): (2, 3), ("milk", "b.whiteboard"): (2, 3), ("milk", "f/x.md"): (1, 3), ("buy", "b.whiteboard"): (1, 1), ("2", "b.whiteboard"): (1, 1),
                     ("naïve", "a/x.md"): (1, 1), ("café", "a/x.md"): (1, 1), ("3rd", "a/x.md"): (1, 1), ("i̇", "a/x.md"): (1, 1)}
