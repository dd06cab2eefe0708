import datetime
import re

import pandas as pd
import pytest

from baobab.plans import files as jobs
from baobab.plans import files_sql as sql
from baobab.sources import excel, files
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,query,keys",
    [
        ("file_encoding_check", sql.FILE_ENCODING_CHECK_SQL, ["file_name"]),
        ("dataset_inventory", sql.DATASET_INVENTORY_SQL, ["table_name"]),
    ],
)
def test_matches_reference_sql(spark, data_root, folder, name, query, keys):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duckdb_frame(query, data_dir), keys)


NULLS = {"", "NSP", "-", "99", "refus"}


def _number(s):
    s = s.strip()
    if s in NULLS:
        return None
    s = re.sub(r"\s", "", s)
    s = re.sub(r"\.(?=\d{3})", "", s).replace(",", ".")
    try:
        return float(s)
    except ValueError:
        return None


def _date(s):
    s = s.strip()
    for fmt in ("%d/%m/%Y", "%Y-%m-%d"):
        try:
            return datetime.datetime.strptime(s, fmt).date()
        except ValueError:
            pass
    return None


def _brute_force(lines):
    """Plain-Python parse of the raw lines, one file at a time."""
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    good, bad = {}, set()
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        try:
            for r in rows:
                bytes(r["raw"]).decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            enc = "latin-1"
        header_seen = False
        for r in rows:
            text = bytes(r["raw"]).decode(enc)
            if text.startswith("#"):
                continue
            if not header_seen:
                header_seen = True
                continue
            if text == "":
                continue
            f = text.split(";")
            if len(f) != 7:
                bad.add((name, r["line_no"]))
                continue
            size = _number(f[3])
            good[(name, r["line_no"])] = (
                f[0].strip(), f[1].strip(), f[2].strip(), None if size is None else int(size),
                _number(f[4]), _number(f[5]), _date(f[6]),
            )
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_ingest_matches_brute_force(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    lines = jobs.read_table(spark, data_dir, "survey_lines")
    typed, quarantine = jobs.ingest_survey_lines(lines, str(tmp_path / "out"))
    good, bad = _brute_force([r.asDict() for r in lines.collect()])
    got = {
        (r["file_name"], r["line_no"]): (
            r["household_id"], r["region"], r["area"], r["hh_size"], r["head_age"], r["income_fcfa"], r["interview_date"]
        )
        for r in typed.collect()
    }
    assert got == good
    assert {(r["file_name"], r["line_no"]) for r in quarantine.collect()} == bad


def test_csv_copies_have_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    rows = spark.range(25).selectExpr("id", "concat('a\\nb ', id) AS note").coalesce(1)
    files.write_csv(rows, str(tmp_path / "copy"))
    assert len(list((tmp_path / "copy").glob("*.csv"))) == 3
    assert sorted(files.read_csv_copy(spark, str(tmp_path / "copy"), rows.schema).collect()) == sorted(rows.collect())


def test_workbooks_are_decoded_one_at_a_time(monkeypatch):
    decoded = []
    monkeypatch.setattr(excel, "read_xlsx", lambda content: decoded.append(content) or {"s": [["a"], ["1"], [], ["3"]]})
    monkeypatch.setattr(excel, "OUTPUT_ROWS", 2)
    frames = excel._explode_workbooks([pd.DataFrame({"path": ["p", "q"], "content": [b"1", b"2"]})])
    first = next(frames)
    assert decoded == [b"1"] and len(first) == 2
    rows = pd.concat([first, *frames])
    assert rows.row_no.tolist() == [2, 3, 4] * 2 and [c["a"] for c in rows.cells] == ["1", None, "3"] * 2
