"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricestats.functions import numbers, periods, text
from pricestats.operators import clean


def _one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_utrim_removes_tabs_and_no_break_spaces(spark):
    got = _one_column(spark, ["  a b ", "\ta ", "　x\n", None, ""], text.utrim)
    assert got == ["a b", "a", "x", None, ""]


def test_pad_code_pads_short_codes_only(spark):
    got = _one_column(spark, ["5001", " 05001 ", "123456", "7", None], text.pad_code)
    assert got == ["05001", "05001", "123456", "00007", None]


def test_cut_at_dot_drops_spreadsheet_decimals(spark):
    got = _one_column(spark, ["12345.0", " 99 ", "1.2.3", None], text.cut_at_dot)
    assert got == ["12345", "99", "1", None]


def test_clean_registry_repairs_damaged_dates(spark):
    # 1906-01-02 is day 2194 counted from 1899-12-30; the invalid date stays.
    values = ["1906-01-02 00:00:00", "1906-02-30 00:00:00", "3167-3", "EN TRAMITE", "4521.0", None]
    got = _one_column(spark, values, text.clean_registry)
    assert got == ["2194", "1906-02-30 00:00:00", "3167-3", "EN TRAMITE", "4521", None]


def test_last_comma_split(spark):
    df = spark.createDataFrame([("Urea, bulto 50 kg",), ("Cal agricola",), ("Aceite 1,5 l, caneca",), (" a ,  ",)],
                               "p string")
    name, pres = text.last_comma_split("p")
    got = [tuple(r) for r in df.select(name, pres).collect()]
    assert got == [("Urea", "bulto 50 kg"), ("Cal agricola", None), ("Aceite 1,5 l", "caneca"), ("a", "")]


def test_parse_price_reads_numbers_and_rejects_junk(spark):
    values = [" 12500 ", "1.5e3", "12.25", "abc", "NaN", "12d", "N/D", "", None]
    got = _one_column(spark, values, clean.parse_price)
    assert got == [Decimal("12500.0000"), Decimal("1500.0000"), Decimal("12.2500"), None, None, None, None, None,
                   None]


def test_status_ok_trims_and_ignores_case(spark):
    values = ["APROBADO", " analizado central ", "Aprobado\t", "RECHAZADO", None]
    assert _one_column(spark, values, clean.status_ok) == [True, True, True, False, False]


def test_article_key_modes(spark):
    rows = [
        ("unit", " urea ", None, None, "bulto|kg|50|0|0", None),
        ("unit", "Urea", None, None, None, None),
        ("brand_registry_unit", "Vacuna", "nan", "", "FRASCO|ML|100", None),
        ("brand_registry_unit", "vacuna ", " Marca ", "1906-01-02 00:00:00", None, None),
        ("characteristic", "jornal", None, None, None, "TIPO: diario"),
        ("characteristic", "jornal", None, None, None, None),
        ("characteristic", None, None, None, None, "X"),
    ]
    df = spark.createDataFrame(rows, "key_mode string, article string, brand string, registry string, unit_spec string, characteristic string")
    got = [r.article_key for r in clean.with_article_key(df).collect()]
    assert got == [
        "UREA_BULTO|KG|50|0|0",
        "UREA_",
        "VACUNA_NA_NA_FRASCO|ML|100",
        "VACUNA_MARCA_2194_NA",
        "JORNAL_TIPO: DIARIO",
        "JORNAL_NAN",
        None,
    ]


def test_period_labels_round_trip(spark):
    dates = [dt.date(2026, 4, 1), dt.date(2019, 1, 1), dt.date(2020, 12, 1)]
    df = spark.createDataFrame([(d,) for d in dates] + [(None,)], "d date")
    rows = df.select(periods.period_label("d").alias("l")).select("l", periods.label_to_period("l")).collect()
    assert [r[0] for r in rows] == ["ABR2026", "ENE2019", "DIC2020", ""]
    assert [r[1] for r in rows] == dates + [None]


def test_previous_period_crosses_years(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1), 1), (dt.date(2026, 2, 1), 3), (dt.date(2026, 5, 1), None)],
                               "p date, s int")
    got = [r[0] for r in df.select(periods.previous_period("p", "s")).collect()]
    assert got == [dt.date(2025, 12, 1), dt.date(2025, 11, 1), dt.date(2026, 4, 1)]
    assert periods.add_months_to_date(dt.date(2026, 1, 1), -3) == dt.date(2025, 10, 1)


def test_exact_trend_does_not_depend_on_float_rounding(spark):
    # Three quotes of 0.1 each against one of 0.1: equal means, although the
    # float sums differ in the last bit.
    schema = "sc decimal(28,4), nc bigint, sp decimal(28,4), np bigint"
    rows = [(Decimal("0.3"), 3, Decimal("0.1"), 1), (Decimal("10"), 1, Decimal("8"), 1),
            (Decimal("5"), 2, Decimal("6"), 2), (Decimal("5"), 1, None, None)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(numbers.exact_trend("sc", "nc", "sp", "np")).collect()]
    assert got == ["Estable", "Positiva", "Negativa", "n.d."]
    pct = [r[0] for r in df.select(numbers.exact_pct_change("sc", "nc", "sp", "np")).collect()]
    assert pct[0] == 0.0 and abs(pct[1] - 25.0) < 1e-12 and pct[3] is None


def test_edge_values_of_text_and_spread(spark):
    from pricestats.functions.text import last_comma_split, upper_trim
    from pricestats.operators.quality import cv_expr

    name, presentation = last_comma_split("p")
    row = spark.createDataFrame([("line\nbreak, 1,5 kg\n", " straße é ")], "p string, t string").select(name, presentation, upper_trim("t")).first()
    assert tuple(row) == ("line\nbreak, 1", "5 kg", "STRAßE É")
    assert spark.createDataFrame([(87.70,)] * 29, "price double").agg(cv_expr()).first()[0] == 0.0


def test_upper_case_keeps_every_character_one_character(spark):
    from pricestats.functions.text import upper_trim

    texts = {"\u1f80\u1fb3\u1f88": "\u1f88\u1fbc\u1f88", "\u1fb2 \u00f1": "\u1fb2 \u00d1", "\ufb01n \u00df": "\ufb01N \u00df", "\u00a0\u00e9t\u00e9\t": "\u00c9T\u00c9", "": ""}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(upper_trim("t")).collect()] == list(texts.values())


def test_a_strict_contract_stops_on_violations(spark):
    import pytest

    found = spark.createDataFrame([(1, "cpc_null")], "row_id bigint, rule string")
    clean.enforce_contract(found, strict=False)
    clean.enforce_contract(found.limit(0), strict=True)
    with pytest.raises(clean.ContractViolation):
        clean.enforce_contract(found, strict=True)


def test_review_codes_and_trends_at_their_bounds(spark):
    from pricestats.operators.quality import review_code

    rows = [(s, n, 400, 1) for s, n in ((500, 1), (499, 1), (300, 1), (301, 1), (800, 1), (799, 1), (1000, 2))] + [(500, 1, None, None)]
    df = spark.createDataFrame(rows, "s int, n int, ps int, pn int").select(*[F.col(c).cast("decimal(28,4)") for c in ("s", "n", "ps", "pn")])
    num, den = numbers.change_terms("s", "n", "ps", "pn")
    assert [r[0] for r in df.select(review_code(num, den, F.col("ps"))).collect()] == [1, 0, 1, 0, 3, 1, 1, 2]


def test_previous_values_are_exactly_one_step_back(spark):
    from pricestats.operators import compare
    from pricestats.operators.aggregate import CELL_COLUMNS

    day = lambda y, m: dt.date(y, m, 1)
    # module, period, price, published; steps of 1, 2 and 3 months, with a gap, a suppressed cell and a turn of the year
    rows = [("one", day(2025, 12), 100, True), ("one", day(2026, 1), 125, True), ("one", day(2026, 3), 90, True), ("one", day(2026, 4), 90, False), ("one", day(2026, 5), 90, True),
            ("two", day(2025, 11), 100, True), ("two", day(2025, 12), 1, True), ("two", day(2026, 1), 75, True), ("three", day(2025, 11), 50, True), ("three", day(2026, 2), 50, True)]
    wide = [(m, p, "05001", None, None, None, "G", "P", None, 2, Decimal(2 * v), float(v), Decimal(v), Decimal(v), ok) for m, p, v, ok in rows]
    kinds = ["string", "date"] + ["string"] * 7 + ["bigint", "decimal(28,4)", "double", "decimal(18,4)", "decimal(18,4)", "boolean"]
    cells = spark.createDataFrame(wide, ", ".join(f"{c} {k}" for c, k in zip(CELL_COLUMNS, kinds)))
    modules = spark.createDataFrame([("one", 1), ("two", 2), ("three", 3)], "module string, step_months int")
    found = {(r.module, r.period): (r.prev_mean, r.change_pct, r.trend) for r in compare.compare_cells(cells, modules).collect()}
    none = (None, None, "n.d.")
    assert found == {
        ("one", day(2025, 12)): none, ("one", day(2026, 1)): (100.0, 25.0, "Positiva"), ("one", day(2026, 3)): none, ("one", day(2026, 5)): none,
        ("two", day(2025, 11)): none, ("two", day(2025, 12)): none, ("two", day(2026, 1)): (100.0, -25.0, "Negativa"),
        ("three", day(2025, 11)): none, ("three", day(2026, 2)): (50.0, 0.0, "Estable"),
    }
