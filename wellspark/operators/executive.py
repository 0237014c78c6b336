"""Executive report: KPIs, class mix, trends, heat map and the five findings.

Inputs are the business views; every output is small (bounded by basins,
companies, classes or months), and the only values read on the driver are
short lists of period labels used to pivot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.operators.views import well_id

# The seven frames of the executive report and the number of columns each one has.
REPORT_FRAMES = {
    "basin_yearly_oil_per_well": 5,
    "company_field_monthly_uptime": 8,
    "secondary_recovery_monthly": 7,
    "basin_yearly_water_cut": 3,
    "company_yearly_gor": 6,
    "basin_well_pareto": 13,
    "basin_pareto_summary": 6,
}


def gor_class_mix(gor: DataFrame) -> DataFrame:
    return gor.groupBy("orientacion").agg(F.count_distinct("nombre_empresa").alias("n_empresas"))


def water_cut_yearly_change(yearly: DataFrame) -> DataFrame:
    per_year = yearly.groupBy("anio").agg(F.avg("water_cut_promedio").alias("water_cut_sistema"))
    # One row per year: a whole-frame window over it stays tiny.
    all_years = Window.partitionBy()
    last = F.max_by("water_cut_sistema", "anio").over(all_years)
    first = F.min_by("water_cut_sistema", "anio").over(all_years)
    change = F.when(F.count(F.lit(1)).over(all_years) > 1, last - first)
    out = per_year.withColumn("cambio_pp", change)
    trend = F.when(F.col("cambio_pp") > 0, "aumentó").when(F.col("cambio_pp") <= 0, "disminuyó")
    return out.select("anio", "water_cut_sistema", "cambio_pp", trend.alias("tendencia"))


def _at_max(df: DataFrame, key: F.Column, name: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals its maximum (the maximum is a one-row frame)."""
    top = df.agg(F.max(key).alias(name))
    return df.join(F.broadcast(top), key == F.col(name), "inner")


def latest_month_oil(fact: DataFrame) -> DataFrame:
    rows = _at_max(fact, F.col("fecha"), "_max_fecha")
    return rows.agg(
        F.max("fecha").alias("fecha"),
        F.sum("prod_pet").cast("decimal(28,4)").alias("prod_pet_total"),
        F.count_distinct(well_id()).alias("n_pozos"),
    )


def latest_month(fact: DataFrame) -> DataFrame:
    """Rows of the last calendar month that a fact has."""
    return _at_max(fact, F.trunc("fecha", "month"), "_latest").drop("_latest")


def latest_month_uptime(uptime: DataFrame) -> DataFrame:
    period = F.col("anio") * 100 + F.col("mes")
    rows = _at_max(uptime, period, "_max_periodo")
    agg = rows.agg(F.max(period).cast("int").alias("periodo"), F.avg("uptime_pct").alias("uptime_promedio"))
    return agg.select("periodo", F.coalesce("uptime_promedio", F.lit(0.0)).alias("uptime_promedio"))


def company_uptime_heatmap(uptime: DataFrame, n: int = 15) -> DataFrame:
    """Mean uptime per top company and period, 0.0 where the company has no row."""
    period = F.format_string("%04d-%02d", F.col("anio"), F.col("mes"))
    months = uptime.groupBy("nombre_empresa", period.alias("periodo")).agg(
        F.sum("tef_total").alias("_tef"), F.avg("uptime_pct").alias("_uptime"))
    companies = months.groupBy("nombre_empresa").agg(  # bounded by the calendar
        F.sum("_tef").alias("_tef"), F.map_from_entries(F.collect_list(F.struct("periodo", "_uptime"))).alias("_months"))
    top = companies.orderBy(F.col("_tef").desc(), F.col("nombre_empresa").asc()).limit(n)
    # At most n rows: a whole-frame window over them stays tiny.
    known = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_months")).over(Window.partitionBy())))
    return top.withColumn("_known", known).select("nombre_empresa", "_months", F.explode("_known").alias("periodo")).select(
        "nombre_empresa", "periodo", F.coalesce(F.col("_months")[F.col("periodo")], F.lit(0.0)).alias("uptime_pct"))


def top_water_cut_basins(yearly: DataFrame, n: int = 10) -> DataFrame:
    per_basin = yearly.groupBy("cuenca").agg(F.avg("water_cut_promedio").alias("water_cut_pct"))
    order = [F.col("water_cut_pct").desc_nulls_last(), F.col("cuenca").asc()]
    top = per_basin.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("posicion"),
                      "cuenca", "water_cut_pct")


def view_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    parts = [frames[name].agg(F.count(F.lit(1)).alias("n_filas"))
             .select(F.lit(name).alias("vista"), "n_filas", F.lit(cols).alias("n_columnas"))
             for name, cols in REPORT_FRAMES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pareto_chart_basin(pareto: DataFrame) -> DataFrame:
    sizes = pareto.groupBy("cuenca").agg(F.count(F.lit(1)).alias("_n"))
    chosen = sizes.orderBy(F.col("_n").desc(), F.col("cuenca").asc()).limit(1).select("cuenca")
    rows = pareto.join(F.broadcast(chosen), "cuenca", "inner")
    return rows.select("cuenca", "nombre_pozo", "tipo_reservorio", "profundidad", "orden_pozo",
                       "prod_pet_total_pozo", "pct_pozos", "pct_prod_acumulada")


def executive_insights(oil_per_well: DataFrame, uptime: DataFrame, wc_change: DataFrame, mix: DataFrame,
                       pareto_summary: DataFrame) -> DataFrame:
    """Five findings in a fixed order, each present only when its input exists, padded to five."""
    last_year = _at_max(oil_per_well, F.col("anio"), "_max_anio")
    best_basin = last_year.orderBy(F.col("ratio_rentabilidad").desc_nulls_last(), F.col("cuenca").asc()).limit(1) \
        .select(F.lit(1).alias("_order"), F.lit("rentabilidad").alias("tipo"), F.col("cuenca").alias("entidad"),
                F.col("ratio_rentabilidad").alias("valor"))
    per_company = uptime.groupBy("nombre_empresa").agg(F.avg("uptime_pct").alias("_u"))
    best_company = per_company.orderBy(F.col("_u").desc_nulls_last(), F.col("nombre_empresa").asc()).limit(1) \
        .select(F.lit(2).alias("_order"), F.lit("uptime").alias("tipo"), F.col("nombre_empresa").alias("entidad"),
                F.col("_u").alias("valor"))
    trend = wc_change.agg(F.count(F.lit(1)).alias("_years"), F.first("tendencia", ignorenulls=True).alias("t"),
                          F.first("cambio_pp", ignorenulls=True).alias("c")) \
        .where(F.col("_years") >= 2) \
        .select(F.lit(3).alias("_order"), F.lit("water_cut").alias("tipo"), F.col("t").alias("entidad"),
                F.abs("c").alias("valor"))
    mix_text = mix.agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("orientacion", "n_empresas"))),
                                 lambda x: F.concat(x["orientacion"], F.lit(": "), x["n_empresas"].cast("string"))),
                     ", ").alias("entidad"),
    ).where(F.col("_n") > 0).select(F.lit(4).alias("_order"), F.lit("gor_mix").alias("tipo"), "entidad",
                                    F.lit(None).cast("double").alias("valor"))
    concentrated = pareto_summary.orderBy(F.col("pct_prod_top_20_pozos").desc_nulls_last(), F.col("cuenca").asc()) \
        .limit(1).select(F.lit(5).alias("_order"), F.lit("pareto").alias("tipo"), F.col("cuenca").alias("entidad"),
                         F.col("pct_prod_top_20_pozos").alias("valor"))
    findings = best_basin.unionByName(best_company).unionByName(trend).unionByName(mix_text).unionByName(concentrated)
    spark = oil_per_well.sparkSession
    slots = spark.range(1, 6).select(F.col("id").cast("int").alias("pos"))
    numbered = findings.select(F.row_number().over(Window.orderBy("_order")).cast("int").alias("pos"),
                               "tipo", "entidad", "valor")
    out = slots.join(numbered, "pos", "left")
    return out.select("pos", F.coalesce("tipo", F.lit("relleno")).alias("tipo"), "entidad", "valor")
