"""Cleaning of raw report lines on made-up rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from wellspark.functions.dates import with_report_date
from wellspark.operators import prepare, star
from wellspark.schema import RAW_COLUMNS


def test_report_dates_priority_and_junk(spark):
    rows = [("2020", "2", None), ("2020", "13", None), ("1899", "1", None), (None, None, "202103"),
            (None, None, "15/03/2021"), (None, None, "2021-03-15"), (None, None, "junk"), (None, None, None),
            (" 2021 ", "03", "01/01/2015"), (None, None, "202113"), (None, None, "00/00/0000"),
            (None, None, "2019-13-01"), (None, None, "S/D")]
    df = spark.createDataFrame(rows, "anio string, mes string, fecha string")
    got = [r["fecha_derivada"] for r in with_report_date(df).collect()]
    assert got == [dt.date(2020, 2, 1), None, None, dt.date(2021, 3, 1), dt.date(2021, 3, 15),
                   dt.date(2021, 3, 15), None, None, dt.date(2021, 3, 1), None, None, None, None]


def _aliases(spark):
    return spark.createDataFrame([("PETROSUR SA", "PETROSUR"), ("P ANDINA", "PETROANDINA")], "alias string, canonical string")


def test_company_spellings(spark):
    # Made-up company spellings with dots, tabs, case and double spaces.
    raw = spark.createDataFrame([(" petrosur s.a. ",), ("\tPETROSUR S.A.",), ("P  ANDINA",), ("ACME   OIL.",),
                                 ("   ",), ("",), (None,)], "empresa string")
    got = {r["empresa_raw"]: r["nombre_empresa"] for r in prepare.normalize_company_names(raw, _aliases(spark)).collect()}
    assert got == {" petrosur s.a. ": "PETROSUR", "\tPETROSUR S.A.": "PETROSUR", "P  ANDINA": "PETROANDINA",
                   "ACME   OIL.": "ACME  OIL", "   ": "NO INFORMADA", "": "NO INFORMADA"}


def _raw(spark, rows):
    full = [{c: None for c in RAW_COLUMNS} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in full],
                                 ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_measures_and_defaults(spark):
    raw = _raw(spark, [dict(source_file="produccion-pozos-2020-a.csv", anio="2020", mes="1", pozo=" P1 ",
                            prod_pet="12,5", prod_gas="-3.25", tef="", profundidad="1234.567", tipo_reservorio="  ")])
    (r,) = prepare.prepare_reports(raw, _aliases(spark)).collect()
    assert r["prod_pet"] == 0.0 and r["prod_gas"] == -3.25 and r["tef"] == 0.0
    assert str(r["profundidad"]) == "1234.57" and r["nombre_pozo"] == "P1"
    assert r["tipo_reservorio"] == "NO INFORMADO" and r["cuenca"] == "NO INFORMADA" and r["file_year"] == 2020


def test_oldest_file_wins_and_repeats_add(spark):
    line = dict(anio="2020", mes="5", pozo="P1", cuenca="C", prod_pet="1.00005")
    raw = _raw(spark, [dict(line, source_file="produccion-pozos-2021-x.csv", prod_pet="9"),
                       dict(line, source_file="produccion-pozos-2020-x.csv"),
                       dict(line, source_file="produccion-pozos-2020-x.csv"),
                       dict(line, source_file="produccion-pozos-2013-x.csv", prod_pet="100")])
    lines = prepare.prepare_lines(raw, _aliases(spark))
    (r,) = star.resolve_fact(lines).collect()
    assert str(r["prod_pet"]) == "2.0001" and r["file_year"] == 2020
    revisions = star.report_revisions(star.batch_sums(lines)).collect()
    assert len(revisions) == 1 and revisions[0]["n_files"] == 2
    assert revisions[0]["winning_file"] == "produccion-pozos-2020-x.csv" and revisions[0]["values_differ"] is True


def test_null_depth_is_one_well(spark):
    line = dict(anio="2020", mes="5", pozo="P1", source_file="produccion-pozos-2020-x.csv", prod_pet="1")
    raw = _raw(spark, [line, dict(line, mes="6"), dict(line, profundidad="10")])
    fact = star.resolve_fact(prepare.prepare_lines(raw, _aliases(spark)))
    wells = fact.select("nombre_pozo", "tipo_reservorio", "profundidad").distinct().count()
    assert wells == 2
    assert fact.where(F.col("profundidad").isNull()).count() == 2
