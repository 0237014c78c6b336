"""The steps that every report shares shuffle the lines once and lose nothing (made-up rows)."""

import os

import pytest

from wellspark.operators import prepare, star
from wellspark.plans import reports
from wellspark.schema import GRAIN, MEASURES, RAW_COLUMNS, RAW_SCHEMA


def line(year, oil, pozo="P1", month="1", file_year=None):
    values = {"source_file": f"f-{file_year or year}.csv", "anio": str(year), "mes": month, "pozo": pozo, "prod_pet": oil}
    return tuple(values.get(c) for c in RAW_COLUMNS)


LINES = [
    line(2020, "1.00004"), line(2020, "1.00004"),  # rounded only once summed
    line(2020, "7", file_year=2021),  # the older file wins
    line(2020, "9", file_year=2013),  # before the load window
    line(2021, "2.5", pozo="P2"), line(2021, "-1", pozo="P3"), line(None, "3", pozo="P4", file_year=2021),
]
TOO_LARGE = line(2022, "123456789012345678", file_year=2020)


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning" in row or "Exchange RoundRobin" in row for row in plan.splitlines())


@pytest.fixture
def aliases(spark):
    return spark.createDataFrame([("A", "B")], "alias string, canonical string")


@pytest.fixture
def folder(spark, aliases, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(str(tmp_path / "well_reports.parquet"))
        aliases.write.parquet(str(tmp_path / "company_aliases.parquet"))
        return str(tmp_path)
    return write


@pytest.mark.parametrize("extra", [[], [TOO_LARGE]])
def test_the_fact_keeps_the_oldest_file_that_fits(spark, aliases, folder, extra):
    source = folder(LINES + extra)
    fact = reports.fact(spark, source)
    lines = prepare.prepare_lines(spark.createDataFrame(LINES + extra, RAW_SCHEMA), aliases)
    columns = [*GRAIN, *MEASURES]
    assert sorted(map(repr, fact.select(columns).collect())) == sorted(
        map(repr, star.resolve_fact(lines).select(columns).collect()))
    oil = {r["nombre_pozo"]: str(r["prod_pet"]) for r in fact.collect()}
    assert oil == {"P1": "7.0000" if extra else "2.0001", "P2": "2.5000", "P3": "-1.0000"}


def test_accepted_and_rejected_lines_are_all_lines(spark, folder):
    bad = reports.quarantine_bad_reports(spark, folder(LINES))
    assert sorted((r["pozo"], r["motivos"]) for r in bad.collect()) == [
        ("P1", ["duplicada"]), ("P1", ["duplicada"]), ("P3", ["negativo"]), ("P4", ["sin_fecha"])]
    screened = os.path.dirname(os.path.dirname(bad.inputFiles()[0]))
    good = spark.read.parquet(f"{screened}/accepted")
    assert good.columns == RAW_COLUMNS
    both = good.unionByName(bad.drop("motivos")).collect()
    assert sorted(map(repr, map(tuple, both))) == sorted(map(repr, LINES))
    assert RAW_SCHEMA.names == RAW_COLUMNS  # screening again meets the same columns


def test_packed_lines_hold_the_same_numbers(spark, aliases):
    texts = ["1.5", "-2", "+3.", ".5", "12,5", None, "", " 7.25 ", "1e3", "5d", "NaN", "1;2", "1.2.3", "0.00005",
             "9999999999.9999", "99999999999.5", "1234567890123456", "1" * 40]
    rows = [tuple({"source_file": f"f-2020-{i}.csv", "anio": "2020", "mes": "1", "pozo": "P", "prod_pet": a,
                   "profundidad": b}.get(c) for c in RAW_COLUMNS)
            for i, (a, b) in enumerate([(t, "10.005") for t in texts] + [("1", t) for t in texts])]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)

    def sums(lines):
        return sorted(map(repr, star.batch_sums(lines).collect()))

    packed = prepare.prepare_packed_lines(raw, aliases)
    assert packed.where(packed["long"].isNull()).count() == 8
    assert sums(packed) == sums(prepare.prepare_lines(raw, aliases))


def test_lines_of_one_month_are_summed_as_whole_numbers(spark, aliases):
    texts = {"short": ["0.1", "0.2", "-0.3"], "mixed": ["1.00005", "2.5", "-0.5"], "half": ["1000000000", "-0.00005"],
             "cancelling": ["1" + "0" * 20, "-1" + "0" * 20, "7"]}
    rows = [tuple({"source_file": "f-2020-1.csv", "anio": "2020", "mes": "1", "pozo": well, "prod_pet": text}.get(c)
                  for c in RAW_COLUMNS) for well, values in texts.items() for text in values]
    packed = prepare.prepare_packed_lines(spark.createDataFrame(rows, RAW_SCHEMA), aliases)
    assert {packed.schema[m].dataType.simpleString() for m in MEASURES} == {"bigint"}
    sums = {r["nombre_pozo"]: str(r["prod_pet"]) for r in star.batch_sums(packed).collect()}
    assert sums == {"short": "0.0000", "mixed": "3.0001", "half": "1000000000.0000", "cancelling": "7.0000"}
