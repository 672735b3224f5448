"""Workbook import: headers in any spelling and order, sheets without data, CSV extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricestats.operators import workbooks

MAY = dt.date(2026, 5, 1)
MODULES = [("crops", "standard", "unit"), ("wages", "characteristic", "characteristic")]
ROWS = "line_id bigint, workbook_id bigint, module string, period date, sheet string, row_no int, cells array<string>"


def _import(spark, rows):
    df = spark.createDataFrame(rows, ROWS).repartition(3)
    modules = spark.createDataFrame(MODULES, "module string, layout string, key_mode string")
    return df, {r.row_id: r for r in workbooks.workbook_import(df, modules).collect()}


def test_headers_decide_where_columns_are(spark):
    header = ["Precio  actual", None, "CÓDIGO_MPIO", "Artículo", "UnMed#", "ESTADO", "Municipio", "fuente ", "Articulo"]
    rows = [
        (1, 1, "crops", MAY, " Información Insumos", 1, header),
        (9, 1, "crops", MAY, " Información Insumos", 1, ["Municipio"]),  # a second header row counts for nothing
        (2, 1, "crops", MAY, " Información Insumos", 2, ["1200", "x", "5001", "urea ", "BULTO|KG|50", "aprobado", "7", "Outlet", "other"]),
        (3, 1, "crops", MAY, " Información Insumos", 3, ["1200", "x", "5001", "urea", "BULTO|KG|50", "rechazado"]),
        (4, 1, "crops", MAY, " Información Insumos", 4, ["900.5", None, None, None, None, "APROBADO"]),
        (5, 1, "crops", MAY, " Información Insumos", 5, None),
        (6, 1, "crops", MAY, "Resumen", 2, ["1", "2"]),
        (7, 2, "wages", MAY, "INFORMACION INSUMOS", 1, ["Caracte.", "Precio Actual", "Articulo"]),  # no status column
        (8, 2, "wages", MAY, "INFORMACION INSUMOS", 2, ["TIPO: DIARIO", "50000", "Jornal"]),
    ]
    df, found = _import(spark, rows)
    assert sorted(found) == [2, 4, 8]
    assert (found[2].muni_code, found[2].source, found[2].article, found[2].article_key, found[2].price) == ("05001", "Outlet", "urea ", "UREA_BULTO|KG|50", Decimal("1200"))
    assert (found[4].muni_code, found[4].price, found[4].pack) == (None, Decimal("900.5"), "")
    assert (found[8].workbook_id, found[8].article_key, found[8].pack) == (2, "JORNAL_TIPO: DIARIO", "TIPO: DIARIO")
    assert workbooks.workbooks_without_data(df).count() == 0


def test_workbooks_without_usable_sheets_are_listed(spark):
    rows = [
        (1, 1, "crops", MAY, "Resumen", 1, ["Municipio", "Precio Actual"]),
        (2, 2, "crops", MAY, "Informacion Insumos", 1, None),
        (3, 2, "crops", MAY, "Informacion Insumos", 2, ["1"]),
        (4, 3, "crops", MAY, "Informacion Insumos", 1, ["Municipio"]),
        (5, 4, "crops", MAY, "Informacion Insumos", 1, ["Precio Actual"]),
    ]
    df, found = _import(spark, rows)
    assert not found
    assert {r.workbook_id: r.lacks for r in workbooks.workbooks_without_data(df).collect()} == {1: "sheet", 2: "header", 3: "price"}


def test_csv_extracts_follow_the_same_rules(spark, tmp_path):
    for module, text in (("crops", 'Estado,Articulo,UnMed.,"Precio Actual"\nAPROBADO,"urea, 50\nkg",B|K|1,70\n'), ("wages", "Precio Actual,Articulo\n5,Jornal\n0,Jornal\n")):
        folder = tmp_path / f"module={module}" / "period=2026-05-01"
        folder.mkdir(parents=True)
        (folder / "extract.csv").write_text(text)
    modules = spark.createDataFrame(MODULES, "module string, layout string, key_mode string")
    found = workbooks.workbook_import(workbooks.csv_rows(spark, str(tmp_path)), modules).collect()
    assert {(r.module, r.period, r.article, r.price) for r in found} == {("crops", MAY, "urea, 50\nkg", Decimal(70)), ("wages", MAY, "Jornal", Decimal(5))}
