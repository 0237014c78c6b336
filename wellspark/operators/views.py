"""Business views over the natural-key production fact.

Every view takes the fact (one row per grain, see ``star.resolve_fact``) and
returns a DataFrame.  Sums stay decimal (exact, order independent); ratios are
computed in double and are null when the denominator is zero.  The reporting
window is applied by ``in_window``, which also chooses the partitions of a written
fact, so that a report of one year reads that year's files alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.numbers import ratio
from wellspark.operators.ordering import ranked_running_sum
from wellspark.schema import FACT_YEAR, MEASURES, SUM_TYPE, WELL_KEY, WINDOW_END, WINDOW_START


def in_window(fact: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Fact rows with start <= fecha < end."""
    if FACT_YEAR in fact.columns:
        last = dt.date.fromisoformat(end) - dt.timedelta(days=1)
        fact = fact.where(F.col(FACT_YEAR).between(dt.date.fromisoformat(start).year, last.year)).drop(FACT_YEAR)
    return fact.where((F.col("fecha") >= F.lit(start).cast("date")) & (F.col("fecha") < F.lit(end).cast("date")))


def well_id() -> F.Column:
    """A non-null value identifying a well; a null depth is one value."""
    return F.struct(*WELL_KEY)


def is_active() -> F.Column:
    """Whether a fact row shows a well at work."""
    return (F.col("prod_pet") > 0) | (F.col("prod_gas") > 0) | (F.col("tef") > 0)


def _sum(col: str, alias: str) -> F.Column:
    return F.sum(col).cast(SUM_TYPE).alias(alias)


def basin_yearly_oil_per_well(fact: DataFrame) -> DataFrame:
    """Yearly oil per basin, active wells, and oil per active well."""
    f = in_window(fact)
    agg = f.groupBy(F.year("fecha").alias("anio"), "cuenca").agg(
        _sum("prod_pet", "prod_pet_acum"),
        F.count_distinct(F.when(is_active(), well_id())).alias("pozos_activos"),
    )
    return agg.withColumn("ratio_rentabilidad", ratio(F.col("prod_pet_acum"), F.col("pozos_activos")))


def _wells_counted_once(fact: DataFrame, month: list[str], places: list[str]) -> DataFrame:
    """Active wells per month, place and company, each well counted once at every level (``_total``, ``_cuenca``, ...).

    All rows of a well and month meet in one shuffle.  Sorted by place, a row whose basin differs from that of the row
    before is the well's first in that basin, and so on; the sums over a member's rows are its distinct wells.
    """
    well = Window.partitionBy(*month, *WELL_KEY)
    by_place, by_company = well.orderBy(*places), well.orderBy("nombre_empresa")
    before = F.lag(F.struct(*places)).over(by_place)
    firsts = {"_total": F.col("_before").isNull()}
    is_first = firsts["_total"]
    for place in places:
        is_first = is_first | ~F.col(f"_before.{place}").eqNullSafe(F.col(place))
        firsts[f"_{place}"] = is_first
    company = (F.row_number().over(by_company) == 1) | ~F.lag("nombre_empresa").over(by_company).eqNullSafe(
        F.col("nombre_empresa"))
    active = fact.where(is_active()).select(*month, *WELL_KEY, *places, "nombre_empresa")
    return (active.withColumn("_before", before).withColumn("_first", company)
            .groupBy(*month, *places, "nombre_empresa")
            .agg(*[F.count_if(value).alias(name) for name, value in firsts.items()], F.count_if("_first").alias("_empresa")))


def monthly_production_rollup(fact: DataFrame) -> DataFrame:
    """Monthly totals and active wells of the whole system, each basin, province, field and company.

    The fact is summed per month, field and company first, so only these sums are repeated for the levels.
    """
    places = ["cuenca", "provincia", "yacimiento"]
    month = ["anio", "mes"]
    f = in_window(fact).withColumns({"anio": F.year("fecha"), "mes": F.month("fecha")})
    levels = {"total": [], "cuenca": places[:1], "provincia": places[:2], "yacimiento": places,
              "empresa": ["nombre_empresa"]}
    members = [*places, "nombre_empresa"]
    parts = f.groupBy(*month, *members).agg(*[_sum(m, m) for m in MEASURES]).unionByName(
        _wells_counted_once(f, month, places), allowMissingColumns=True)
    level, wells = F.lit("total"), F.sum("_total")
    for name, column in [*zip(places, places), ("empresa", "nombre_empresa")]:  # the innermost one present wins
        present = F.grouping(column) == 0
        level, wells = F.when(present, name).otherwise(level), F.when(present, F.sum(f"_{name}")).otherwise(wells)
    totals = parts.groupingSets([[*month, *columns] for columns in levels.values()], *month, *members).agg(
        level.alias("nivel"), *[_sum(m, m) for m in MEASURES], F.coalesce(wells, F.lit(0)).alias("pozos_activos"))
    return totals.select(*month, "nivel", *members, *MEASURES, "pozos_activos")


def company_field_monthly_uptime(fact: DataFrame) -> DataFrame:
    """Monthly uptime per company and field, capped at 100 percent."""
    f = in_window(fact)
    agg = f.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "nombre_empresa", "yacimiento").agg(
        _sum("tef", "tef_total"),
        F.count_distinct(well_id()).alias("pozos_reportando"),
        F.day(F.last_day(F.min("fecha"))).alias("dias_del_mes"),
    )
    uptime = 100.0 * F.col("tef_total").cast("double") / (F.col("dias_del_mes") * F.col("pozos_reportando"))
    return agg.withColumn("uptime_pct", F.least(uptime, F.lit(100.0)))


def secondary_recovery_monthly(fact: DataFrame) -> DataFrame:
    """Monthly injected water versus oil per basin and field, fields with injection only."""
    f = in_window(fact)
    agg = f.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "cuenca", "yacimiento").agg(
        _sum("iny_agua", "iny_agua_total"),
        _sum("prod_pet", "prod_pet_total"),
    )
    return agg.where(F.col("iny_agua_total") > 0).withColumn(
        "ratio_inyeccion_vs_petroleo", ratio(F.col("iny_agua_total"), F.col("prod_pet_total"))
    )


def well_monthly_water_cut(fact: DataFrame) -> DataFrame:
    """Monthly water cut per well, basin and field."""
    f = in_window(fact)
    agg = f.groupBy(
        F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), *WELL_KEY, "cuenca", "yacimiento"
    ).agg(_sum("prod_agua", "prod_agua_total"), _sum("prod_pet", "prod_pet_total"))
    denominator = F.col("prod_agua_total") + F.col("prod_pet_total")
    return agg.withColumn("water_cut_pct", 100.0 * ratio(F.col("prod_agua_total"), denominator))


def company_yearly_gor(fact: DataFrame) -> DataFrame:
    """Yearly gas-oil ratio per company and its orientation class."""
    f = in_window(fact)
    agg = f.groupBy(F.year("fecha").alias("anio"), "nombre_empresa").agg(
        _sum("prod_gas", "prod_gas_total"), _sum("prod_pet", "prod_pet_total")
    )
    gas, oil = F.col("prod_gas_total"), F.col("prod_pet_total")
    gor = ratio(gas, oil)
    # gor >= 1 compared on the exact decimal sums (the sign of the oil sum flips the inequality).
    at_least_one = F.when(oil > 0, gas >= oil).when(oil < 0, gas <= oil).otherwise(F.lit(False))
    orientation = (
        F.when(gor.isNull() & (gas > 0), "Gas-oriented")
        .when(gor.isNull(), "No production")
        .when(at_least_one, "Gas-oriented")
        .otherwise("Oil-oriented")
    )
    return agg.select("anio", "nombre_empresa", "prod_gas_total", "prod_pet_total",
                      gor.alias("gor"), orientation.alias("orientacion"))


def basin_well_pareto(fact: DataFrame) -> DataFrame:
    """Pareto ranking of wells by oil inside each basin.

    Wells are aggregated first (one row per basin and well), then ranked with the
    offset method so that a dominant basin is spread over many tasks.
    """
    f = in_window(fact)
    wells = f.groupBy("cuenca", *WELL_KEY).agg(_sum("prod_pet", "prod_pet_total_pozo"))
    order = [F.col("prod_pet_total_pozo").desc(), F.col("nombre_pozo").asc(), F.col("tipo_reservorio").asc(),
             F.col("profundidad").asc_nulls_first()]
    ranked = ranked_running_sum(wells, ["cuenca"], order, value_col="prod_pet_total_pozo",
                                rank_col="orden_pozo", running_col="prod_acumulada")
    totals = wells.groupBy("cuenca").agg(
        F.count(F.lit(1)).alias("total_pozos_cuenca"),
        F.sum("prod_pet_total_pozo").cast(SUM_TYPE).alias("prod_total_cuenca"),
    )
    out = ranked.join(totals, "cuenca", "inner")
    total = F.col("prod_total_cuenca")
    return out.select(
        "cuenca", *WELL_KEY, "prod_pet_total_pozo",
        F.col("orden_pozo").cast("bigint").alias("orden_pozo"),
        "total_pozos_cuenca", "prod_total_cuenca",
        F.col("prod_acumulada").cast(SUM_TYPE).alias("prod_acumulada"),
        (100.0 * F.col("orden_pozo") / F.col("total_pozos_cuenca")).alias("pct_pozos"),
        (100.0 * ratio(F.col("prod_acumulada"), total)).alias("pct_prod_acumulada"),
        (F.col("orden_pozo") * 5 <= F.col("total_pozos_cuenca")).alias("es_top_20_pct_pozos"),
        F.when(total != 0, F.col("prod_acumulada") * 5 <= total * 4).alias("dentro_80_pct_produccion"),
    )


def basin_pareto_summary(pareto: DataFrame) -> DataFrame:
    """Per basin: wells in the top 20 percent and the share of oil they produce."""
    top = F.col("es_top_20_pct_pozos")
    agg = pareto.groupBy("cuenca").agg(
        F.count_if(top).alias("pozos_top_20_pct"),
        F.count(F.lit(1)).alias("pozos_totales"),
        F.sum(F.when(top, F.col("prod_pet_total_pozo"))).cast(SUM_TYPE).alias("prod_pet_top_20_pct"),
        F.sum("prod_pet_total_pozo").cast(SUM_TYPE).alias("prod_pet_total"),
    )
    return agg.withColumn("pct_prod_top_20_pozos", 100.0 * ratio(F.col("prod_pet_top_20_pct"), F.col("prod_pet_total")))


def basin_monthly_water_cut(water_cut: DataFrame) -> DataFrame:
    """Unweighted mean monthly water cut per basin over well rows."""
    return water_cut.groupBy("anio", "mes", "cuenca").agg(F.avg("water_cut_pct").alias("water_cut_promedio"))


def basin_yearly_water_cut(water_cut: DataFrame, first_year: int = 2015, last_year: int = 2026) -> DataFrame:
    """Unweighted mean yearly water cut per basin over well-month rows."""
    return (water_cut.where(F.col("anio").between(first_year, last_year))
            .groupBy("anio", "cuenca").agg(F.avg("water_cut_pct").alias("water_cut_promedio")))


def well_activity_span(fact: DataFrame) -> DataFrame:
    """First and last month, fact rows and distinct months of every well (whole fact)."""
    return fact.groupBy(*WELL_KEY).agg(
        F.min("fecha").alias("primera_fecha"),
        F.max("fecha").alias("ultima_fecha"),
        F.count(F.lit(1)).alias("n_filas"),
        F.count_distinct("fecha").alias("n_meses"),
    )


def well_monthly_boe(fact: DataFrame) -> DataFrame:
    """Barrel-of-oil equivalent per well and month: oil plus gas / 6."""
    agg = fact.groupBy(*WELL_KEY, "fecha").agg(_sum("prod_pet", "prod_pet"), _sum("prod_gas", "prod_gas"))
    return agg.withColumn("boe", F.col("prod_pet").cast("double") + F.col("prod_gas").cast("double") / 6.0)


def basin_metrics_answer(oil_per_well: DataFrame, water_cut: DataFrame, recovery: DataFrame,
                         fact: DataFrame) -> DataFrame:
    """Nested metrics answer per lower-cased basin name.

    Each list is bounded by the time span and the fields of a basin, not by the
    number of wells, so collecting it into one row is safe.
    """
    zero = F.lit(0.0)
    keys = in_window(fact).select(F.lower("cuenca").alias("cuenca_key")).distinct()

    rent = oil_per_well.groupBy(F.lower("cuenca").alias("cuenca_key")).agg(
        F.sort_array(F.collect_list(F.struct(
            "anio", "cuenca",
            F.coalesce(F.col("prod_pet_acum").cast("double"), zero).alias("prod_pet_acum"),
            "pozos_activos",
            F.coalesce(F.col("ratio_rentabilidad"), zero).alias("ratio_rentabilidad"),
        ))).alias("_r"))
    rent = rent.select("cuenca_key", F.transform("_r", lambda x: F.struct(
        x["anio"].alias("anio"), x["prod_pet_acum"].alias("prod_pet_acum"),
        x["pozos_activos"].alias("pozos_activos"), x["ratio_rentabilidad"].alias("ratio_rentabilidad"),
    )).alias("rentabilidad"))

    wc_year = water_cut.groupBy(F.lower("cuenca").alias("cuenca_key"), "anio").agg(
        F.avg("water_cut_pct").alias("wc"))
    wc = wc_year.groupBy("cuenca_key").agg(F.sort_array(F.collect_list(F.struct(
        "anio", F.coalesce("wc", zero).alias("water_cut_promedio")))).alias("water_cut"))

    rec = recovery.groupBy(F.lower("cuenca").alias("cuenca_key")).agg(
        F.sort_array(F.collect_list(F.struct(
            "anio", "mes", "yacimiento", "cuenca",
            F.coalesce(F.col("iny_agua_total").cast("double"), zero).alias("iny_agua_total"),
            F.coalesce(F.col("prod_pet_total").cast("double"), zero).alias("prod_pet_total"),
            F.coalesce("ratio_inyeccion_vs_petroleo", zero).alias("ratio_inyeccion_vs_petroleo"),
        ))).alias("_r"))
    rec = rec.select("cuenca_key", F.transform("_r", lambda x: F.struct(
        x["anio"].alias("anio"), x["mes"].alias("mes"), x["yacimiento"].alias("yacimiento"),
        x["iny_agua_total"].alias("iny_agua_total"), x["prod_pet_total"].alias("prod_pet_total"),
        x["ratio_inyeccion_vs_petroleo"].alias("ratio_inyeccion_vs_petroleo"),
    )).alias("recuperacion"))

    out = keys.join(rent, "cuenca_key", "left").join(wc, "cuenca_key", "left").join(rec, "cuenca_key", "left")
    empty = {
        "rentabilidad": "array<struct<anio:int,prod_pet_acum:double,pozos_activos:bigint,ratio_rentabilidad:double>>",
        "water_cut": "array<struct<anio:int,water_cut_promedio:double>>",
        "recuperacion": "array<struct<anio:int,mes:int,yacimiento:string,iny_agua_total:double,"
                        "prod_pet_total:double,ratio_inyeccion_vs_petroleo:double>>",
    }
    return out.select("cuenca_key", *[F.coalesce(F.col(c), F.array().cast(t)).alias(c) for c, t in empty.items()])

