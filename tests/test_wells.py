"""Series and latest rows of wells, where lines without a well name make up a large part of the fact (made-up rows)."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from wellspark.operators import series

NAMELESS = "POZO_DESCONOCIDO"


@pytest.fixture(scope="module")
def fact(spark):
    rows = []
    for i in range(900):
        month = dt.date(2020 + i % 3, 1 + i % 12, 1)
        if i % 3 == 0:  # one well for Spark, with many fields
            rows.append((month, "ACME", "C", "P", f"Y{i}", NAMELESS, "NO INFORMADO", None, Decimal(i)))
        else:
            rows.append((month, "ACME", "C", "P", "Y", f"W{i % 40}", "CONVENCIONAL", Decimal(i % 2) or None, Decimal(i)))
    return spark.createDataFrame(rows, "fecha date, nombre_empresa string, cuenca string, provincia string, "
                                       "yacimiento string, nombre_pozo string, tipo_reservorio string, "
                                       "profundidad decimal(12,2), prod_pet decimal(18,4)")


def test_series_sums_before_it_is_dealt_by_well(spark, fact):
    expected = defaultdict(float)
    for r in fact.collect():
        expected[r.nombre_pozo, r.profundidad, r.fecha] += float(r.prod_pet)
    found = series.monthly_well_series(fact)
    assert {(r.nombre_pozo, r.profundidad, r.fecha): r.target for r in found.collect()} == expected
    plan = found._jdf.queryExecution().sparkPlan().toString()
    spark_plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and spark_plan.rindex("partial_sum") > spark_plan.rindex("Exchange")


def test_wells_are_chosen_with_or_without_depth(spark, fact):
    wells = spark.createDataFrame([(NAMELESS, "NO INFORMADO", None), ("W1", "CONVENCIONAL", Decimal(1))],
                                  "nombre_pozo string, tipo_reservorio string, profundidad decimal(12,2)")
    found = {(r.nombre_pozo, r.profundidad) for r in series.restrict_to_wells(fact, wells).collect()}
    assert found == {(NAMELESS, None), ("W1", Decimal(1))}
