"""Delimited and workbook readers on files made up for the test (including a byte-order mark)."""

import io
import os
import random
import zipfile

import pytest

from panelkit.sources.delimited import read_indicator_csv, read_municipal_csv
from panelkit.sources.records import text_blocks
from panelkit.sources.sinks import read_csv, write_bucketed, write_csv
from panelkit.sources.tables import OIL_SHOCK_MONTHS
from panelkit.sources.workbooks import read_workbook_sheet


def test_indicator_csv_with_bom(spark, tmp_path):
    # Made-up export rows: a quoted ';', a padded value, NA and empty fields.
    text = (
        '﻿"id";"okato";"territory";"indicator";"kind_of_activity";"units";"year";"value"\n'
        '"1";"01000";"A";"i";"a; b";"u";"2001";"1.234,5"\n'
        '"2";NA;" B ";"i";"k";"u";"2002";" 7 "\n'
        '"3";"";"C";"i";"k";"u";"2003";"-"\n'
    )
    (tmp_path / "part.csv").write_text(text, encoding="utf-8")
    rows = sorted(read_indicator_csv(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in rows] == [
        (1, "01000", "A", "i", "a; b", "u", 2001, 1234.5),
        (2, None, "B", "i", "k", "u", 2002, 7.0),
        (3, None, "C", "i", "k", "u", 2003, None),
    ]


def test_municipal_csv(spark, tmp_path):
    # Made-up records: one padded model label, one missing model.
    text = (
        "region,municipality,oktmo,mun_type,year,model\n"
        '"RU01 X","m","01500000001","Муниципальный район","2010"," Избираемый мэр"\n'
        '"RU01 X","n","01500000002",NA,"2011",NA\n'
    )
    (tmp_path / "part.csv").write_text(text, encoding="utf-8")
    rows = sorted(read_municipal_csv(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in rows] == [
        ("RU01 X", "m", "01500000001", "Муниципальный район", 2010, "Избираемый мэр"),
        ("RU01 X", "n", "01500000002", None, 2011, None),
    ]


def test_columns_are_matched_by_header_name(spark, tmp_path):
    # Made-up record with its columns in another order and one column more.
    (tmp_path / "part.csv").write_text("year,model,extra,oktmo,region,mun_type,municipality\n2010,M,e,01,R,T,m\n", encoding="utf-8")
    assert [tuple(r) for r in read_municipal_csv(spark, str(tmp_path)).collect()] == [("R", "m", "01", "T", 2010, "M")]
    lacking = tmp_path / "lacking"
    lacking.mkdir()
    (lacking / "part.csv").write_text("region,year\nR,2010\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_municipal_csv(spark, str(lacking))


@pytest.fixture
def small_splits(spark):
    """Files are read in blocks of about 700 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_breaks_in_quotes_over_several_splits(spark, tmp_path, small_splits, end):
    """Made-up records: fields with line breaks, doubled quotes and separators, some longer than a split."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["a", "é", "\n", '"', ",", " b", "\r\n", "x" * rng.randint(1, 30)]) for _ in range(rng.randint(1, 12)))
    want = []
    for part in range(2):
        rows = [("R", f"m{part}-{i}", "01", "T", 2010, f"<{word() * (150 if i % 40 == 7 else 1)}>") for i in range(120)]
        with open(tmp_path / f"{part}.csv", "w", encoding="utf-8", newline="") as f:
            f.write("\ufeff" * part + "region,municipality,oktmo,mun_type,year,model" + end)
            f.writelines(",".join('"' + str(c).replace('"', '""') + '"' for c in r) + end for r in rows)
        want += rows
    got = read_municipal_csv(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert text_blocks(spark, str(tmp_path)).count() > 20


def test_report_reads_back_row_for_row(spark, tmp_path):
    """Made-up texts that CSV readers tend to take for something else."""
    texts = [None, "", "NA", "\\N", "\\", "a\nb", "a\r\nb", ' "x", ', "null", " ", "é;,\t"]
    df = spark.createDataFrame([(i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)], "id int, `a text` string, v double")
    write_csv(df.repartition(2), str(tmp_path / "report"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "report"), df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path):
    rows = [(f"t{i % 40}", 2000 + i // 40, float(i)) for i in range(400)]
    tables = []
    for name in ("left", "right"):
        df = spark.createDataFrame(rows, f"territory string, year int, {name} double").repartition(3)
        tables.append(write_bucketed(df, f"bucketed_{name}", str(tmp_path / name), ["territory", "year"], 4))
    joined = tables[0].hint("merge").join(tables[1], ["territory", "year"])
    plan = joined._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert joined.count() == 400 and joined.where("left <> right").isEmpty()


def _workbook(sheets: list[list[list]]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{names}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Target="worksheets/data{len(sheets) - i}.xml" Type="{rel}/worksheet"/>'
            for i in range(1, len(sheets) + 1)
        )
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, rows in enumerate(sheets, start=1):
            cells = ""
            for r, row in enumerate(rows, start=1):
                cs = ""
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if isinstance(v, str):
                        cs += f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
                    elif v is not None:
                        cs += f'<c r="{ref}"><v>{v}</v></c>'
                cells += f'<row r="{r}">{cs}</row>'
            zf.writestr(f"xl/worksheets/data{len(sheets) - i}.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
    return buf.getvalue()


def test_fourth_sheet_by_position(spark, tmp_path):
    other = [["date", "supply_shock", "news_shock"], ["1999M01", 9, 9]]
    data = [["date", "supply_shock", "news_shock"], ["1975M01", 0.5, -1.25], ["1975-02", None, 2]]
    (tmp_path / "a.xlsx").write_bytes(_workbook([other, other, other, data]))
    (tmp_path / "b.xlsx").write_bytes(_workbook([other, other, other, [data[0], ["1980M03", 1, None]]]))
    got = sorted(tuple(r)[:3] for r in read_workbook_sheet(spark, str(tmp_path), OIL_SHOCK_MONTHS).collect())
    assert got == [("1975-02", None, 2.0), ("1975M01", 0.5, -1.25), ("1980M03", 1.0, None)]
    assert os.path.exists(tmp_path / "a.xlsx")
