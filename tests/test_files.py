"""Raw-file readers: files written here (invented people and shops) read back into tables."""

import os

from tillbook.sources import files
from tillbook.sources.personnel import personnel_scan

HEADER = list(files.PERSONNEL_HEADERS)


def write(path, text, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))


def test_personnel_csv_binds_by_header_and_counts_cells(spark, scratch):
    # Columns reordered: last two header names swapped with the first two.
    header = HEADER[2:] + HEADER[:2]
    full = ["x"] * 23 + ["Ann Lee", "Female"]
    lines = [",".join(f'"{h}"' if "," in h else h for h in header),
             ",".join(full),
             ",".join(['"O""Neil, Jr"'] + ["v"] * 21 + ["", "Bo", "Male"]),
             "a,b,c",
             ",".join(["y"] * 27),
             ""]
    write(os.path.join(scratch, "hr", "sheet.csv"), "\n".join(lines), newline="\r\n")
    df = files.read_personnel_csv(spark, os.path.join(scratch, "hr"))
    rows = {r.record_no: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].name == "Ann Lee" and rows[1].gender == "Female" and rows[1].n_cells == 25
    assert rows[2].age == "O\"Neil, Jr" and rows[2].signed_date == "" and rows[2].n_cells == 25
    assert rows[3].n_cells == 3 and rows[4].n_cells == 27
    clean, bad = personnel_scan(df)
    assert clean.count() == 2
    assert sorted((r.record_no, r.reason) for r in bad.collect()) == [(3, "short row"), (4, "long row")]


def test_retail_payroll_attendance_roster_and_tree(spark, scratch):
    write(os.path.join(scratch, "p", "products.csv"),
          'product_id,name,category,unit_price,unit_cost,supplier\n'
          'P001,"Beans, Dark",Coffee,15.99,10.50,"Roasters, Ltd"\nP002,Mug,Gear,abc,8.00,\n')
    prod = {r.product_id: r for r in files.read_retail_csv(spark, os.path.join(scratch, "p"), "products").collect()}
    assert prod["P001"].name == "Beans, Dark" and float(prod["P001"].unit_price) == 15.99
    assert prod["P002"].unit_price is None
    write(os.path.join(scratch, "oi", "order_items.csv"),
          "order_id,product_id,quantity,unit_price\n1,P001,2,15.99\n1,P002,1,12.99\n2,P001,1,15.99\n")
    items = sorted((r.order_id, r.line_no, r.product_id)
                   for r in files.read_retail_csv(spark, os.path.join(scratch, "oi"), "order_lines").collect())
    assert items == [(1, 1, "P001"), (1, 2, "P002"), (2, 1, "P001")]
    write(os.path.join(scratch, "s", "salary.txt"),
          "\nName,Salary,Email\nAnn,Barista,50000,ann@shop.example\nBo,Manager,70000,bo@shop.example\n",
          newline="\r\n")
    sal = sorted(tuple(r) for r in files.read_payroll_text(spark, os.path.join(scratch, "s")).collect())
    assert [(n, t, float(s), e) for n, t, s, e in sal] == [
        ("Ann", "Barista", 50000.0, "ann@shop.example"), ("Bo", "Manager", 70000.0, "bo@shop.example")]
    write(os.path.join(scratch, "a", "attendance-2024-03-01.csv"),
          "Name, Date, Clock-in, Clock-out\nAnn, 2024-03-01, 08:52, 17:38\nBo, 2024-03-01, 09:05,\n")
    att = sorted(tuple(r)[:4] for r in files.read_attendance_csv(spark, os.path.join(scratch, "a")).collect())
    assert att == [("Ann", " 2024-03-01", " 08:52", " 17:38"), ("Bo", " 2024-03-01", " 09:05", None)]
    write(os.path.join(scratch, "r", "oncall.txt"), "Ann: Mon, Tue\n\nBo: Fri", newline="\r\n")
    roster = sorted((r.line_no, r.line) for r in files.read_roster_text(spark, os.path.join(scratch, "r")).collect())
    assert roster == [(1, "Ann: Mon, Tue"), (2, ""), (3, "Bo: Fri")]
    write(os.path.join(scratch, "tree", "site 1", "R&D", "a b.md"), "# hi\n")
    tree = files.read_share_tree(spark, os.path.join(scratch, "tree")).collect()
    assert [(r.path, bytes(r.content)) for r in tree] == [("site 1/R&D/a b.md", b"# hi\n")]


def test_sheet_cells_with_line_breaks_and_many_cells(spark, scratch):
    # Made-up sheet: one address over two lines, one record of 90 cells.
    cells = ["v"] * 24
    header = ",".join(f'"{h}"' for h in HEADER)
    write(os.path.join(scratch, "hr", "sheet.csv"), "\n".join([header, ",".join(['"Ann\nLee, ""A"""', *cells]), "", ",".join(["w"] * 90), "alone"]) + "\n")
    rows = {r.record_no: r for r in files.read_personnel_csv(spark, os.path.join(scratch, "hr")).collect()}
    assert {n: (r.name, r.n_cells) for n, r in rows.items()} == {1: ('Ann\nLee, "A"', 25), 2: ("w", 90), 3: ("alone", 1)}
    assert rows[3].gender is None


def test_each_retail_export_is_bound_by_its_own_header(spark, scratch):
    write(os.path.join(scratch, "p", "a.csv"), "product_id,unit_price,unit_cost\nP1,9.00,4.00\n")
    write(os.path.join(scratch, "p", "b.csv"), "Unit_Cost,product_id,unit_price,name\n5.00,P2,8.00,\n")
    for line_breaks in (True, False):
        rows = files.read_retail_csv(spark, os.path.join(scratch, "p"), "products", line_breaks).collect()
        assert sorted((r.product_id, float(r.unit_price), float(r.unit_cost), r.name) for r in rows) == [("P1", 9, 4, None), ("P2", 8, 5, None)]


def test_payroll_rows_without_a_name_are_kept(spark, scratch):
    write(os.path.join(scratch, "s", "salary.txt"), "Name,Salary,Email\n,Barista,50000,x@shop.example\nName,Manager,70000,n@shop.example\n")
    rows = files.read_payroll_text(spark, os.path.join(scratch, "s")).collect()
    assert sorted((r[0] or "", r[1]) for r in rows) == [("", "Barista"), ("Name", "Manager")]


def test_form_job_from_sheet_csv(spark, scratch):
    from tillbook.plans.forms import run_form_job
    # Made-up employees.
    rows = [",".join(HEADER)]
    for i, (first, last) in enumerate([("Ann", "Lee"), ("Mary Jo", "Doe"), ("Mary", "Jo Doe")]):
        cells = [""] * 25
        cells[4], cells[5], cells[17] = last, first, "A citizen of the United States"
        rows.append(",".join(cells))
    rows.append("too,short")
    write(os.path.join(scratch, "hr", "sheet.csv"), "\n".join(rows) + "\n")
    out = os.path.join(scratch, "out")
    forms = {r.file_name: r for r in run_form_job(spark, None, out,
                                                  sheet_csv=os.path.join(scratch, "hr")).collect()}
    assert sorted(forms) == ["i-9_Ann_Lee.pdf", "i-9_Mary_Jo_Doe.pdf"]
    assert forms["i-9_Mary_Jo_Doe.pdf"].row_id == 3 and forms["i-9_Mary_Jo_Doe.pdf"].n_records == 2
    summary = spark.read.parquet(os.path.join(out, "summary")).collect()[0]
    assert (summary.records, summary.rejected, summary.forms) == (4, 1, 2)


def test_share_tree_glob_and_boards(spark, scratch):
    from tillbook.sources.share import board_scan
    write(os.path.join(scratch, "t", "a", "b.whiteboard"),
          '{"space": {"_id": "s"}, "artifacts": [{"_id": "x", "w": 1, "h": 2}]}')
    write(os.path.join(scratch, "t", "a", "note.md"), "# note")
    boards = files.read_share_tree(spark, os.path.join(scratch, "t"), "*.whiteboard")
    assert [r.path for r in boards.collect()] == ["a/b.whiteboard"]
    arts, bad = board_scan(boards)
    assert [(r.path, r.artifact_id, r.w) for r in arts.collect()] == [("a/b.whiteboard", "x", 1.0)]
    assert bad.count() == 0
