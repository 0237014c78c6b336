"""Business views on a small made-up fact, and the distributed ranking against a plain window."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from wellspark.operators import views
from wellspark.operators.ordering import ranked_running_sum

FACT_DDL = ("fecha date, nombre_empresa string, cuenca string, provincia string, yacimiento string, "
            "nombre_pozo string, tipo_reservorio string, profundidad decimal(12,2), prod_pet decimal(18,4), "
            "prod_gas decimal(18,4), prod_agua decimal(18,4), iny_pet decimal(18,4), iny_gas decimal(18,4), "
            "iny_agua decimal(18,4), tef decimal(18,4)")


def _fact(spark, rows):
    d = Decimal
    full = [(dt.date(*r[0]), r[1], r[2], "PR", r[3], r[4], "C", r[5] if r[5] is None else d(r[5]),
             d(r[6]), d(r[7]), d(r[8]), d(0), d(0), d(r[9]), d(r[10])) for r in rows]
    return spark.createDataFrame(full, FACT_DDL)


def test_active_wells_and_ratio(spark):
    fact = _fact(spark, [((2020, 1, 1), "E", "B1", "Y", "P1", None, "10", "0", "0", "0", "5"),
                         ((2020, 2, 1), "E", "B1", "Y", "P1", None, "10", "0", "0", "0", "5"),
                         ((2020, 1, 1), "E", "B1", "Y", "P2", "5", "0", "0", "0", "0", "0"),
                         ((2021, 1, 1), "E", "B2", "Y", "P3", "5", "0", "0", "0", "0", "0")])
    got = {(r["anio"], r["cuenca"]): r for r in views.basin_yearly_oil_per_well(fact).collect()}
    assert got[(2020, "B1")]["pozos_activos"] == 1 and got[(2020, "B1")]["ratio_rentabilidad"] == 20.0
    assert got[(2021, "B2")]["pozos_activos"] == 0 and got[(2021, "B2")]["ratio_rentabilidad"] is None


def test_gor_classes(spark):
    fact = _fact(spark, [((2020, 1, 1), "GAS", "B", "Y", "P1", None, "0", "5", "0", "0", "1"),
                         ((2020, 1, 1), "NONE", "B", "Y", "P2", None, "0", "0", "0", "0", "1"),
                         ((2020, 1, 1), "EQ", "B", "Y", "P3", None, "2", "2", "0", "0", "1"),
                         ((2020, 1, 1), "OIL", "B", "Y", "P4", None, "3", "2", "0", "0", "1")])
    got = {r["nombre_empresa"]: r["orientacion"] for r in views.company_yearly_gor(fact).collect()}
    assert got == {"GAS": "Gas-oriented", "NONE": "No production", "EQ": "Gas-oriented", "OIL": "Oil-oriented"}


def test_ranked_running_sum_matches_plain_window(spark):
    rows = [(f"B{i % 3}", f"W{i:03d}", float((i * 37) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, w string, v double")
    order = [F.col("v").desc(), F.col("w").asc()]
    got = ranked_running_sum(df, ["g"], order, value_col="v", num_partitions=7)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("g", "w", F.row_number().over(w).alias("_rank"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_running"))
    a = got.select("g", "w", "_rank", "_running")
    assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0


def test_pareto_running_total_ends_at_basin_total(spark):
    fact = _fact(spark, [((2020, 1, 1), "E", "B", "Y", f"P{i}", None, str(i % 4), "0", "0", "0", "1")
                         for i in range(12)])
    p = views.basin_well_pareto(fact).orderBy("orden_pozo").collect()
    assert [r["orden_pozo"] for r in p] == list(range(1, 13))
    assert p[-1]["prod_acumulada"] == p[-1]["prod_total_cuenca"]
    assert sum(r["es_top_20_pct_pozos"] for r in p) == 2


def test_rollup_levels_add_up_and_count_shared_wells_once(spark):
    fact = _fact(spark, [((2020, 1, 1), "E1", "B1", "Y1", "P1", None, "10", "0", "0", "0", "5"),
                         ((2020, 1, 1), "E2", "B1", "Y2", "P1", None, "-4", "0", "0", "0", "1"),
                         ((2020, 1, 9), "E2", "B2", "Y2", "P2", "5", "0", "0", "0", "0", "0")])
    got = {(r["nivel"], r["cuenca"], r["yacimiento"], r["nombre_empresa"]): (r["prod_pet"], r["pozos_activos"])
           for r in views.monthly_production_rollup(fact).collect()}
    assert len(got) == 1 + 2 + 2 + 3 + 2
    assert got["total", None, None, None] == (6, 1)
    assert got["yacimiento", "B1", "Y2", None] == (-4, 1) and got["yacimiento", "B2", "Y2", None] == (0, 0)
    assert got["empresa", None, None, "E2"] == (-4, 1)


def test_rollup_counts_wells_of_several_places_and_companies(spark):
    rows = [((2020, 1 + i % 2, 1 + i % 3), f"E{i * 5 % 4}", f"B{i * 7 % 3}", f"Y{i * 11 % 5}", f"P{i % 9}",
             None if i % 2 else "5", str(i % 3), "0", "0", "0", "0") for i in range(200)]
    fact = _fact(spark, rows)
    rollup = views.monthly_production_rollup(fact)
    got = {(r["mes"], r["nivel"], r["cuenca"], r["yacimiento"], r["nombre_empresa"]): r["pozos_activos"]
           for r in rollup.collect()}
    want = {}
    for (_, month, _), company, basin, field, well, depth, oil, *_ in rows:
        for key in [("total", None, None, None), ("cuenca", basin, None, None), ("provincia", basin, None, None),
                    ("yacimiento", basin, field, None), ("empresa", None, None, company)]:
            want.setdefault((month, *key), set()).update([(well, depth)] if oil != "0" else [])
    assert got == {key: len(wells) for key, wells in want.items()}


def test_rollup_does_not_repeat_wells_for_each_level(spark):
    fact = _fact(spark, [((2020, 1, 1), "E1", "B1", "Y1", "P1", None, "10", "0", "0", "0", "5")])
    plan = views.monthly_production_rollup(fact)._jdf.queryExecution().executedPlan().toString()
    levels, wells = plan.split("Union", 1)
    assert "Expand" in levels and "nombre_pozo" in wells and "Expand" not in wells
