"""CSV price exports read from files and normalised. All files are made up for the tests."""

import datetime as dt
import decimal

from granary.operators.direct import price_csv_ingest
from granary.sources.price_files import read_price_files

ONE = "https://example.invalid/one.csv"
TWO = "https://example.invalid/two.csv"


def test_both_header_layouts_are_read(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        '\ufeffdate,cm_name,mkt_name,um_name,cur_name,mp_price,note\n2021-03-15,Millet,"Thiès, ""north""",KG,XOF,250.5,x\n2021-04-15,,Dakar,KG,XOF,1,x\n',
        encoding="utf-8",
    )
    (tmp_path / "two.csv").write_text("mp_month,mp_year,cmName,mktName,umName,currName,price\n7,2022,Rice,Kano,KG,NGN,300\n8,2022,Rice,Kano,KG,,310\n", encoding="utf-8")
    cells = read_price_files(spark, {ONE: str(tmp_path / "one.csv"), TWO: str(tmp_path / "two.csv")})
    found = cells.orderBy("source_url", "line_no").collect()
    assert [(r.source_url, r.date, r.mp_month) for r in found] == [(ONE, "2021-03-15", None), (ONE, "2021-04-15", None), (TWO, None, "7"), (TWO, None, "8")]
    assert [r.line_no for r in found] == [1, 2, 1, 2]

    resources = spark.createDataFrame([("a", "SEN", ONE), ("b", "NGA", TWO)], "dataset_id string, country_code string, url string")
    prices = price_csv_ingest(cells.withColumnRenamed("line_no", "row_no"), resources).orderBy("country_code", "row_no").drop("row_no").collect()
    assert [tuple(r) for r in prices] == [
        (dt.date(2022, 7, 1), "NGA", "Rice", "Kano", "KG", "NGN", decimal.Decimal("300")),
        (dt.date(2022, 8, 1), "NGA", "Rice", "Kano", "KG", "XOF", decimal.Decimal("310")),
        (dt.date(2021, 3, 1), "SEN", "Millet", 'Thiès, "north"', "KG", "XOF", decimal.Decimal("250.5")),
    ]


def test_texts_come_back_as_they_stand(spark, tmp_path):
    # Line breaks inside quotes, blanks, a backslash, empty fields, other columns first.
    (tmp_path / "one.csv").write_bytes(b'note,price,mkt_name\nx," 1\t","two\nlines, ""and\r\n a third"\n,,\ny,2,a\\b \ny,2,a\\b \n')
    # Lines that end as on Windows.
    (tmp_path / "two.csv").write_bytes(b'date,mkt_name\r\n,"two\r\nlines"\r\n')
    (tmp_path / "other.csv").write_text("note,other\n1,2\n")
    (tmp_path / "none.csv").write_text("")
    files = {ONE: "one.csv", TWO: "two.csv", "other": "other.csv", "none": "none.csv"}
    found = read_price_files(spark, {url: str(tmp_path / name) for url, name in files.items()}).orderBy("source_url", "line_no")
    assert [tuple(r) for r in found.select("source_url", "line_no", "price", "mkt_name", "date").collect()] == [
        (ONE, 1, " 1\t", 'two\nlines, "and\r\n a third', None),
        (ONE, 2, "", "", None),
        (ONE, 3, "2", "a\\b ", None),
        (ONE, 4, "2", "a\\b ", None),
        (TWO, 1, None, "two\nlines", ""),
    ]


def test_records_stay_in_the_tasks_that_read_them(spark, tmp_path):
    # Records that were sent to all tasks, or dealt out anew, would have to fit into memory or onto the disk once more.
    files = {}
    for name in ("one", "two"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text("price,date\n" + "".join(f"{i},{name}\n" for i in range(25_000)))
        files[name] = str(tmp_path / name)
    found = read_price_files(spark, files | {"again": files["two"]})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    rows = sorted((r.source_url, r.line_no, r.price, r.date) for r in found.collect())
    assert rows == [(url, i + 1, str(i), date) for url, date in (("again", "two"), ("one", "one"), ("two", "two")) for i in range(25_000)]


def test_columns_beyond_those_read_may_hold_line_breaks(spark, tmp_path):
    width = 105
    odd = '"a ""b"",\n""\n c\\"'
    record = ",".join(["5", *[odd] * (width - 1)])
    (tmp_path / "wide.csv").write_text("\n".join([",".join(["price", *(f"note {i}" for i in range(width - 1))]), record, record, "6"]))
    found = read_price_files(spark, {ONE: str(tmp_path / "wide.csv")}).orderBy("line_no").collect()
    assert [(r.line_no, r.price) for r in found] == [(1, "5"), (2, "5"), (3, "6")]


def test_no_files_give_no_rows(spark):
    assert read_price_files(spark, {}).count() == 0
