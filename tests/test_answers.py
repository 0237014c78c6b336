"""Answers about one well or one basin, on small made-up months."""

import datetime as dt
from decimal import Decimal

import pyarrow.dataset as ds
import pytest
from wellspark.plans import answers, reports

WELL = "nombre_pozo string, tipo_reservorio string, profundidad double, fecha date, target double, " \
       "primera_fecha_pozo date, in_window boolean"


@pytest.fixture(scope="module")
def months(spark):
    rows = [(f"W{w:03d}", "CONVENCIONAL", depth, dt.date(2021, i + 1, 1), 100.0 - 5 * i + w, dt.date(2021, 1, 1), True)
            for w in range(40) for depth in (None, 0.0) for i in range(1 + w % 12)]
    return spark.createDataFrame(rows, WELL)


def test_a_basin_is_found_in_any_case(spark, monkeypatch):
    rows = [(dt.date(2021, 1, 1), "ACME", basin, "P", "Y", "W", "CONVENCIONAL", Decimal(1), *[Decimal(n)] * 7)
            for n, basin in enumerate(["Norte", "SUR"], 1)]
    fact = spark.createDataFrame(rows, "fecha date, nombre_empresa string, cuenca string, provincia string, yacimiento "
                                       "string, nombre_pozo string, tipo_reservorio string, profundidad decimal(12,2), "
                                 + ", ".join(f"{m} decimal(18,4)" for m in
                                             ("prod_pet", "prod_gas", "prod_agua", "iny_pet", "iny_gas", "iny_agua", "tef")))
    monkeypatch.setattr(reports, "fact", lambda *_: fact)
    answer = answers.basin_answer(spark, "", "sur").collect()
    assert [r.cuenca_key for r in answer] == ["sur"]
    assert answer[0].rentabilidad[0].prod_pet_acum == 2.0 and answer[0].water_cut[0].water_cut_promedio == 50.0
    assert answer[0].recuperacion[0].ratio_inyeccion_vs_petroleo == 1.0
    assert not answers.basin_answer(spark, "", "este").collect()
