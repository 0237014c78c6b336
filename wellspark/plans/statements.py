"""Independent SQL statements of what several jobs return (DuckDB dialect).

Each constant states a query's result in plain SQL over the input tables
(registered as views named after the tables).  The tests run them in DuckDB and
compare with the Spark jobs of ``plans``; they are a check, not a code path.
"""

from __future__ import annotations

# White-space characters stripped at both ends: blank, tab, line feed, carriage return, form feed, vertical tab.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

_NUMBER = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'"


def _parse(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, {_NUMBER}) THEN TRY_CAST(trim({col}, {_WS}) AS DECIMAL(38,12)) END)"


def _text(col: str, default: str) -> str:
    return f"coalesce(nullif(trim({col}, {_WS}), ''), '{default}')"


_DATE_PARTS = f"""
  SELECT r.*,
    CASE WHEN regexp_full_match(anio, '\\s*[0-9]+\\s*') THEN TRY_CAST(trim(anio, {_WS}) AS INTEGER) END AS _y,
    CASE WHEN regexp_full_match(mes, '\\s*[0-9]+\\s*') THEN TRY_CAST(trim(mes, {_WS}) AS INTEGER) END AS _m,
    trim(fecha, {_WS}) AS _t
  FROM well_reports r"""

_DATED = f"""
  SELECT *,
    CASE WHEN regexp_full_match(_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(_t AS DOUBLE) END AS _num
  FROM ({_DATE_PARTS})"""

_DERIVED = f"""
  SELECT *,
    CASE
      WHEN _y BETWEEN 1900 AND 2100 AND _m BETWEEN 1 AND 12 THEN make_date(_y, _m, 1)
      WHEN _num BETWEEN 190001 AND 210012 THEN
        CASE WHEN CAST(round(_num) AS INTEGER) // 100 BETWEEN 1900 AND 2100
              AND CAST(round(_num) AS INTEGER) % 100 BETWEEN 1 AND 12
             THEN make_date(CAST(round(_num) AS INTEGER) // 100, CAST(round(_num) AS INTEGER) % 100, 1) END
      WHEN regexp_full_match(_t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(TRY_STRPTIME(_t, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(_t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(TRY_STRPTIME(_t, '%Y-%m-%d') AS DATE)
    END AS fecha_derivada
  FROM ({_DATED})"""

_COMPANY_KEY = (f"trim(replace(replace(upper(trim(empresa, {_WS})), '.', ''), '  ', ' '), {_WS})")

# Prepared lines with exact decimal measures; undated lines kept (column fecha may be null).
_LINES = f"""
  SELECT source_file,
    TRY_CAST(regexp_extract(source_file, '(20[1-2][0-9])', 1) AS INTEGER) AS file_year,
    fecha_derivada AS fecha,
    CASE WHEN coalesce(a.canonical, d._ck) IS NULL OR coalesce(a.canonical, d._ck) = '' THEN 'NO INFORMADA'
         ELSE coalesce(a.canonical, d._ck) END AS nombre_empresa,
    {_text('cuenca', 'NO INFORMADA')} AS cuenca,
    {_text('provincia', 'NO INFORMADA')} AS provincia,
    {_text('yacimiento', 'NO INFORMADO')} AS yacimiento,
    {_text('pozo', 'POZO_DESCONOCIDO')} AS nombre_pozo,
    {_text('tipo_reservorio', 'NO INFORMADO')} AS tipo_reservorio,
    CAST(round({_parse('profundidad')}, 2) AS DECIMAL(12,2)) AS profundidad,
    coalesce({_parse('prod_pet')}, 0) AS prod_pet, coalesce({_parse('prod_gas')}, 0) AS prod_gas,
    coalesce({_parse('prod_agua')}, 0) AS prod_agua, coalesce({_parse('iny_pet')}, 0) AS iny_pet,
    coalesce({_parse('iny_gas')}, 0) AS iny_gas, coalesce({_parse('iny_agua')}, 0) AS iny_agua,
    coalesce({_parse('tef')}, 0) AS tef
  FROM (SELECT *, {_COMPANY_KEY} AS _ck FROM ({_DERIVED})) d
  LEFT JOIN company_aliases a ON a.alias = d._ck"""

_GRAIN = "fecha, nombre_empresa, cuenca, provincia, yacimiento, nombre_pozo, tipo_reservorio, profundidad"
_MEASURES = ["prod_pet", "prod_gas", "prod_agua", "iny_pet", "iny_gas", "iny_agua", "tef"]
_ROUNDED = ", ".join(f"CAST(round({m}, 4) AS DECIMAL(18,4)) AS {m}" for m in _MEASURES)
_SUMS = ", ".join(f"sum({m}) AS {m}" for m in _MEASURES)

_FACT = f"""
  SELECT {_GRAIN}, {_ROUNDED} FROM (
    SELECT *, row_number() OVER (PARTITION BY {_GRAIN} ORDER BY file_year, source_file) AS _rn
    FROM (SELECT source_file, file_year, {_GRAIN}, {_SUMS}
          FROM ({_LINES}) WHERE fecha IS NOT NULL AND file_year BETWEEN 2015 AND 2026
          GROUP BY source_file, file_year, {_GRAIN})
  ) WHERE _rn = 1"""

_F = f"(SELECT * FROM ({_FACT}) WHERE fecha >= DATE '2015-01-01' AND fecha < DATE '2027-01-01')"
_WELL = "row(nombre_pozo, tipo_reservorio, profundidad)"

PREPARED_REPORTS = f"""
SELECT source_file, file_year, fecha, nombre_empresa, cuenca, provincia, yacimiento, nombre_pozo, tipo_reservorio,
  profundidad, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in _MEASURES)}
FROM ({_LINES}) WHERE fecha IS NOT NULL"""

NORMALIZED_COMPANY_NAMES = f"""
SELECT DISTINCT empresa AS empresa_raw,
  CASE WHEN coalesce(a.canonical, k._ck) IS NULL OR coalesce(a.canonical, k._ck) = '' THEN 'NO INFORMADA'
       ELSE coalesce(a.canonical, k._ck) END AS nombre_empresa
FROM (SELECT DISTINCT empresa, {_COMPANY_KEY} AS _ck FROM well_reports WHERE empresa IS NOT NULL) k
LEFT JOIN company_aliases a ON a.alias = k._ck"""

DERIVED_REPORT_DATES = f"SELECT DISTINCT anio, mes, fecha, fecha_derivada FROM ({_DERIVED})"

FILE_BATCHES = f"""
SELECT source_file, {_GRAIN}, {_ROUNDED}, n_lines FROM (
  SELECT source_file, {_GRAIN}, {_SUMS}, count(*) AS n_lines
  FROM ({_LINES}) WHERE fecha IS NOT NULL GROUP BY source_file, {_GRAIN})"""

RESOLVED_FACT = _FACT

BASIN_YEARLY_OIL_PER_WELL = f"""
SELECT CAST(year(fecha) AS INTEGER) AS anio, cuenca, CAST(sum(prod_pet) AS DECIMAL(28,4)) AS prod_pet_acum,
  count(DISTINCT CASE WHEN prod_pet > 0 OR prod_gas > 0 OR tef > 0 THEN {_WELL} END) AS pozos_activos,
  CAST(sum(prod_pet) AS DOUBLE) / nullif(count(DISTINCT CASE WHEN prod_pet > 0 OR prod_gas > 0 OR tef > 0
                                                       THEN {_WELL} END), 0) AS ratio_rentabilidad
FROM {_F} GROUP BY 1, 2"""

COMPANY_FIELD_MONTHLY_UPTIME = f"""
SELECT anio, mes, nombre_empresa, yacimiento, tef_total, pozos_reportando, dias_del_mes,
  least(100.0 * CAST(tef_total AS DOUBLE) / (dias_del_mes * pozos_reportando), 100.0) AS uptime_pct
FROM (SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, nombre_empresa, yacimiento,
        CAST(sum(tef) AS DECIMAL(28,4)) AS tef_total, count(DISTINCT {_WELL}) AS pozos_reportando,
        CAST(day(last_day(min(fecha))) AS INTEGER) AS dias_del_mes
      FROM {_F} GROUP BY 1, 2, 3, 4)"""

SECONDARY_RECOVERY_MONTHLY = f"""
SELECT * , CAST(iny_agua_total AS DOUBLE) / nullif(CAST(prod_pet_total AS DOUBLE), 0) AS ratio_inyeccion_vs_petroleo
FROM (SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, cuenca, yacimiento,
        CAST(sum(iny_agua) AS DECIMAL(28,4)) AS iny_agua_total, CAST(sum(prod_pet) AS DECIMAL(28,4)) AS prod_pet_total
      FROM {_F} GROUP BY 1, 2, 3, 4)
WHERE iny_agua_total > 0"""

WELL_MONTHLY_WATER_CUT = f"""
SELECT *, 100.0 * CAST(prod_agua_total AS DOUBLE)
          / nullif(CAST(prod_agua_total AS DOUBLE) + CAST(prod_pet_total AS DOUBLE), 0) AS water_cut_pct
FROM (SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
        nombre_pozo, tipo_reservorio, profundidad, cuenca, yacimiento,
        CAST(sum(prod_agua) AS DECIMAL(28,4)) AS prod_agua_total, CAST(sum(prod_pet) AS DECIMAL(28,4)) AS prod_pet_total
      FROM {_F} GROUP BY 1, 2, 3, 4, 5, 6, 7)"""

COMPANY_YEARLY_GOR = f"""
SELECT anio, nombre_empresa, prod_gas_total, prod_pet_total, gor,
  CASE WHEN gor IS NULL AND prod_gas_total > 0 THEN 'Gas-oriented'
       WHEN gor IS NULL THEN 'No production'
       WHEN (prod_pet_total > 0 AND prod_gas_total >= prod_pet_total)
         OR (prod_pet_total < 0 AND prod_gas_total <= prod_pet_total) THEN 'Gas-oriented'
       ELSE 'Oil-oriented' END AS orientacion
FROM (SELECT CAST(year(fecha) AS INTEGER) AS anio, nombre_empresa,
        CAST(sum(prod_gas) AS DECIMAL(28,4)) AS prod_gas_total, CAST(sum(prod_pet) AS DECIMAL(28,4)) AS prod_pet_total,
        CAST(sum(prod_gas) AS DOUBLE) / nullif(CAST(sum(prod_pet) AS DOUBLE), 0) AS gor
      FROM {_F} GROUP BY 1, 2)"""

BASIN_WELL_PARETO = f"""
SELECT cuenca, nombre_pozo, tipo_reservorio, profundidad, prod_pet_total_pozo, orden_pozo, total_pozos_cuenca,
  prod_total_cuenca, prod_acumulada,
  100.0 * orden_pozo / total_pozos_cuenca AS pct_pozos,
  100.0 * CAST(prod_acumulada AS DOUBLE) / nullif(CAST(prod_total_cuenca AS DOUBLE), 0) AS pct_prod_acumulada,
  orden_pozo * 5 <= total_pozos_cuenca AS es_top_20_pct_pozos,
  CASE WHEN prod_total_cuenca <> 0 THEN prod_acumulada * 5 <= prod_total_cuenca * 4 END AS dentro_80_pct_produccion
FROM (
  SELECT *,
    row_number() OVER w AS orden_pozo,
    count(*) OVER (PARTITION BY cuenca) AS total_pozos_cuenca,
    CAST(sum(prod_pet_total_pozo) OVER (PARTITION BY cuenca) AS DECIMAL(28,4)) AS prod_total_cuenca,
    CAST(sum(prod_pet_total_pozo) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,4))
      AS prod_acumulada
  FROM (SELECT cuenca, nombre_pozo, tipo_reservorio, profundidad,
          CAST(sum(prod_pet) AS DECIMAL(28,4)) AS prod_pet_total_pozo
        FROM {_F} GROUP BY 1, 2, 3, 4)
  WINDOW w AS (PARTITION BY cuenca ORDER BY prod_pet_total_pozo DESC, nombre_pozo, tipo_reservorio,
               profundidad NULLS FIRST))"""

BASIN_PARETO_SUMMARY = f"""
SELECT cuenca, count(*) FILTER (WHERE es_top_20_pct_pozos) AS pozos_top_20_pct, count(*) AS pozos_totales,
  CAST(sum(prod_pet_total_pozo) FILTER (WHERE es_top_20_pct_pozos) AS DECIMAL(28,4)) AS prod_pet_top_20_pct,
  CAST(sum(prod_pet_total_pozo) AS DECIMAL(28,4)) AS prod_pet_total,
  100.0 * CAST(sum(prod_pet_total_pozo) FILTER (WHERE es_top_20_pct_pozos) AS DOUBLE)
    / nullif(CAST(sum(prod_pet_total_pozo) AS DOUBLE), 0) AS pct_prod_top_20_pozos
FROM ({BASIN_WELL_PARETO}) GROUP BY cuenca"""

BASIN_MONTHLY_WATER_CUT = f"""
SELECT anio, mes, cuenca, avg(water_cut_pct) AS water_cut_promedio FROM ({WELL_MONTHLY_WATER_CUT}) GROUP BY 1, 2, 3"""

BASIN_YEARLY_WATER_CUT = f"""
SELECT anio, cuenca, avg(water_cut_pct) AS water_cut_promedio FROM ({WELL_MONTHLY_WATER_CUT})
WHERE anio BETWEEN 2015 AND 2026 GROUP BY 1, 2"""

WELL_ACTIVITY_SPAN = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, min(fecha) AS primera_fecha, max(fecha) AS ultima_fecha,
  count(*) AS n_filas, count(DISTINCT fecha) AS n_meses
FROM ({_FACT}) GROUP BY 1, 2, 3"""

WELL_MONTHLY_BOE = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, fecha, CAST(sum(prod_pet) AS DECIMAL(28,4)) AS prod_pet,
  CAST(sum(prod_gas) AS DECIMAL(28,4)) AS prod_gas,
  CAST(sum(prod_pet) AS DOUBLE) + CAST(sum(prod_gas) AS DOUBLE) / 6.0 AS boe
FROM ({_FACT}) GROUP BY 1, 2, 3, 4"""

GOR_CLASS_MIX = f"""
SELECT orientacion, count(DISTINCT nombre_empresa) AS n_empresas FROM ({COMPANY_YEARLY_GOR}) GROUP BY 1"""

LATEST_MONTH_OIL = f"""
SELECT max(fecha) AS fecha, CAST(sum(prod_pet) AS DECIMAL(28,4)) AS prod_pet_total, count(DISTINCT {_WELL}) AS n_pozos
FROM ({_FACT}) WHERE fecha = (SELECT max(fecha) FROM ({_FACT}))"""

TOP_WATER_CUT_BASINS = f"""
SELECT CAST(row_number() OVER (ORDER BY water_cut_pct DESC NULLS LAST, cuenca) AS INTEGER) AS posicion, cuenca,
  water_cut_pct
FROM (SELECT cuenca, avg(water_cut_promedio) AS water_cut_pct FROM ({BASIN_YEARLY_WATER_CUT}) GROUP BY 1)
ORDER BY posicion LIMIT 10"""

NEGATIVE_OIL_ROWS = f"""
SELECT source_file, fecha, nombre_pozo, prod_pet FROM ({PREPARED_REPORTS}) WHERE prod_pet < 0"""

RECENT_LOAD_RUNS = "SELECT id, records_loaded, status, created_at FROM load_runs ORDER BY id DESC LIMIT 20"

CATALOG_DISCOVERY = r"""
SELECT anio, arg_max(url, position) AS url FROM (
  SELECT *, list_filter(CAST(regexp_extract_all(concat_ws(' ', coalesce(name, ''), coalesce(description, ''),
                                                          coalesce(url, ''), coalesce(resource_id, '')),
                                                '20[1-2][0-9]') AS INTEGER[]),
                        lambda y: y BETWEEN 2015 AND 2026)[1] AS anio
  FROM catalog_resources
  WHERE (lower(coalesce(format, '')) = 'csv' OR contains(lower(coalesce(url, '')), '.csv'))
    AND contains(lower(concat_ws(' ', coalesce(name, ''), coalesce(description, ''))), 'pozo')
    AND contains(lower(concat_ws(' ', coalesce(name, ''), coalesce(description, ''))), 'produ')
    AND url <> '')
WHERE anio IS NOT NULL GROUP BY anio"""

_SERIES = f"""
SELECT nombre_pozo, tipo_reservorio, CAST(profundidad AS DOUBLE) AS profundidad, fecha, target, primera_fecha_pozo,
  fecha >= DATE '2015-01-01' AND fecha < DATE '2027-01-01' AS in_window
FROM (SELECT *, min(fecha) OVER (PARTITION BY nombre_pozo, tipo_reservorio, profundidad) AS primera_fecha_pozo
      FROM (SELECT nombre_pozo, tipo_reservorio, profundidad, fecha, CAST(sum(prod_pet) AS DOUBLE) AS target
            FROM ({_FACT}) GROUP BY 1, 2, 3, 4))
WHERE fecha >= DATE '2014-07-01' AND fecha < DATE '2027-01-01'"""

MONTHLY_WELL_SERIES = _SERIES

WELL_LAG_FEATURES = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, fecha, target,
  lag(target, 1) OVER w AS target_lag_1, lag(target, 3) OVER w AS target_lag_3, lag(target, 6) OVER w AS target_lag_6
FROM ({_SERIES})
WINDOW w AS (PARTITION BY nombre_pozo, tipo_reservorio, profundidad ORDER BY fecha)"""

WELL_ZERO_STREAK = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, fecha,
  CAST(CASE WHEN coalesce(target, 0) = 0 THEN _rn - coalesce(_last_nz, 0) ELSE 0 END AS INTEGER) AS streak_ceros
FROM (SELECT *, max(CASE WHEN coalesce(target, 0) <> 0 THEN _rn END)
                  OVER (PARTITION BY nombre_pozo, tipo_reservorio, profundidad ORDER BY fecha
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _last_nz
      FROM (SELECT *, row_number() OVER (PARTITION BY nombre_pozo, tipo_reservorio, profundidad ORDER BY fecha) AS _rn
            FROM ({_SERIES})))"""

WELL_AGE_MONTHS = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, fecha,
  CAST(12 * (year(fecha) - year(primera_fecha_pozo)) + (month(fecha) - month(primera_fecha_pozo)) AS INTEGER)
    AS edad_pozo_meses
FROM ({_SERIES})"""

LAST_TWELVE_MONTHS = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, fecha, target, CAST(orden AS INTEGER) AS orden
FROM (SELECT *, row_number() OVER (PARTITION BY nombre_pozo, tipo_reservorio, profundidad ORDER BY fecha DESC) AS orden
      FROM ({_SERIES}) WHERE in_window)
WHERE orden <= 12"""

TIME_DIMENSION = f"""
SELECT DISTINCT fecha, CAST(year(fecha) AS SMALLINT) AS anio, CAST(month(fecha) AS SMALLINT) AS mes,
  CAST(quarter(fecha) AS SMALLINT) AS trimestre, CAST(CASE WHEN month(fecha) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS semestre
FROM ({_FACT})"""

LATEST_MONTH_UPTIME = f"""
SELECT CAST(max(anio * 100 + mes) AS INTEGER) AS periodo, coalesce(avg(uptime_pct), 0.0) AS uptime_promedio
FROM ({COMPANY_FIELD_MONTHLY_UPTIME})
WHERE anio * 100 + mes = (SELECT max(anio * 100 + mes) FROM ({COMPANY_FIELD_MONTHLY_UPTIME}))"""

WELL_ROLLING_FEATURES = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, fecha,
  CASE WHEN count(target) OVER w >= 3 THEN avg(target) OVER w END AS target_roll_mean_6,
  CASE WHEN count(target) OVER w >= 3 THEN stddev_samp(target) OVER w END AS target_roll_std_6
FROM ({_SERIES})
WINDOW w AS (PARTITION BY nombre_pozo, tipo_reservorio, profundidad ORDER BY fecha ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)"""

INVENTORY_BASE = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, nombre_empresa, cuenca, provincia, yacimiento, fecha, prod_pet
FROM (SELECT *, max(fecha) OVER (PARTITION BY nombre_pozo, tipo_reservorio, profundidad) AS _last FROM ({_FACT}))
WHERE fecha = _last"""

FILTER_OPTIONS = f"""
SELECT DISTINCT 'cuenca' AS campo, cuenca AS valor FROM ({INVENTORY_BASE}) WHERE cuenca IS NOT NULL
UNION
SELECT DISTINCT 'empresa' AS campo, nombre_empresa AS valor FROM ({INVENTORY_BASE}) WHERE nombre_empresa IS NOT NULL"""

_KEY = "nombre_pozo, tipo_reservorio, profundidad"


def _series_from(start: str, lower: str) -> str:
    """Monthly oil series per well, first date over the whole fact, rows from ``lower`` on."""
    return f"""
SELECT nombre_pozo, tipo_reservorio, CAST(profundidad AS DOUBLE) AS profundidad, fecha, target, primera_fecha_pozo,
  fecha >= DATE '{start}' AND fecha < DATE '2027-01-01' AS in_window
FROM (SELECT *, min(fecha) OVER (PARTITION BY {_KEY}) AS primera_fecha_pozo
      FROM (SELECT {_KEY}, fecha, CAST(sum(prod_pet) AS DOUBLE) AS target FROM ({_FACT}) GROUP BY 1, 2, 3, 4))
WHERE fecha >= DATE '{lower}' AND fecha < DATE '2027-01-01'"""


def _top(series: str, n: int, include_history: bool) -> str:
    where = "" if include_history else "WHERE in_window"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, nombre_pozo, tipo_reservorio, profundidad NULLS FIRST) AS INTEGER)
  AS posicion, {_KEY}, total
FROM (SELECT {_KEY}, CAST(sum(CAST(round(target, 4) AS DECIMAL(38,4))) AS DOUBLE) AS total
      FROM ({series}) {where} GROUP BY 1, 2, 3)
ORDER BY posicion LIMIT {n}"""


def _features(series: str) -> str:
    return f"""
SELECT *, CAST(CASE WHEN coalesce(target, 0) = 0 THEN _rn - coalesce(_last_nz, 0) ELSE 0 END AS INTEGER) AS streak_ceros
FROM (SELECT *, max(CASE WHEN coalesce(target, 0) <> 0 THEN _rn END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS _last_nz
      FROM (SELECT *, lag(target, 1) OVER w AS target_lag_1, lag(target, 3) OVER w AS target_lag_3,
              lag(target, 6) OVER w AS target_lag_6,
              CASE WHEN count(target) OVER r >= 3 THEN avg(target) OVER r END AS target_roll_mean_6,
              CASE WHEN count(target) OVER r >= 3 THEN stddev_samp(target) OVER r END AS target_roll_std_6,
              row_number() OVER w AS _rn,
              CAST(12 * (year(fecha) - year(primera_fecha_pozo)) + (month(fecha) - month(primera_fecha_pozo)) AS INTEGER)
                AS edad_pozo_meses
            FROM ({series})
            WINDOW w AS (PARTITION BY {_KEY} ORDER BY fecha),
                   r AS (PARTITION BY {_KEY} ORDER BY fecha ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
      WINDOW w AS (PARTITION BY {_KEY} ORDER BY fecha))"""


def _restricted(series: str, top: str) -> str:
    return f"""
SELECT s.* FROM ({series}) s
WHERE EXISTS (SELECT 1 FROM ({top}) t WHERE t.nombre_pozo = s.nombre_pozo AND t.tipo_reservorio = s.tipo_reservorio
              AND t.profundidad IS NOT DISTINCT FROM s.profundidad)"""


_DASH_SERIES = _series_from("2015-01-01", "2014-07-01")
TOP_WELLS_BY_TARGET = _top(_DASH_SERIES, 1000, False)

LATEST_FEATURE_ROW = f"""
SELECT {_KEY}, fecha, target, target_lag_1, target_lag_3, target_lag_6, target_roll_mean_6, target_roll_std_6,
  streak_ceros, edad_pozo_meses
FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY fecha DESC) AS _k
      FROM ({_features(_restricted(_DASH_SERIES, _top(_DASH_SERIES, 2000, False)))})
      WHERE in_window AND target_lag_6 IS NOT NULL AND target_roll_mean_6 IS NOT NULL)
WHERE _k = 1"""

_STATE = """CASE WHEN (coalesce(target, 0.0) = 0.0 AND coalesce(target_lag_1, 0.0) = 0.0
                  AND coalesce(target_lag_3, 0.0) = 0.0) OR coalesce(streak_ceros, 0) >= 3
                 THEN 'Inactivo' ELSE 'Activo' END"""

OPERATIONAL_STATE = f"SELECT {_KEY}, {_STATE} AS estado_operativo FROM ({LATEST_FEATURE_ROW})"

_GATED = f"""
SELECT *, CASE WHEN estado_operativo = 'Activo' THEN p END AS pred_prod_pet_final,
  estado_operativo = 'Activo' AND p IS NOT NULL AS prediccion_confiable,
  CASE WHEN estado_operativo = 'Inactivo' THEN 'Pozo sin produccion reciente. Forecast oculto por inactividad operativa.'
       WHEN p IS NULL THEN 'Sin prediccion disponible.' ELSE 'Forecast disponible para pozo activo.' END
    AS motivo_prediccion
FROM (SELECT *, {_STATE} AS estado_operativo,
        CASE WHEN NOT isnan(target_roll_mean_6) THEN target_roll_mean_6 END AS p
      FROM ({LATEST_FEATURE_ROW}))"""

FORECAST_GATING = f"""
SELECT {_KEY}, estado_operativo, p AS pred_prod_pet_modelo, pred_prod_pet_final, prediccion_confiable,
  motivo_prediccion, prediccion_confiable AS mostrar_prediccion_en_ui
FROM ({_GATED})"""

# Break-even volume at price 75 and fixed opex 15000.
_THRESHOLD = "(15000.0 / 75.0)"
_MONTHS = f"""CASE WHEN pred_prod_pet_final IS NULL THEN NULL
  WHEN pred_prod_pet_final <= {_THRESHOLD} THEN 0.0
  ELSE least(greatest((pred_prod_pet_final - {_THRESHOLD})
       / greatest((coalesce(target_lag_3, 0.0) - coalesce(target_lag_1, 0.0)) / 2.0, 0.001), 0.0), 24.0) END"""
_STATUS = "CASE WHEN m IS NULL THEN 'Sin prediccion' WHEN m < 3 THEN 'Rojo' WHEN m < 6 THEN 'Amarillo' ELSE 'Verde' END"

CLOSURE_OUTLOOK = f"""
SELECT {_KEY}, {_THRESHOLD} AS umbral, pred_prod_pet_final * 75.0 - 15000.0 AS margen_estimado_usd,
  m AS meses_al_cierre, {_STATUS} AS estado
FROM (SELECT *, {_MONTHS} AS m FROM ({_GATED}))"""

WELL_INVENTORY = f"""
SELECT b.nombre_pozo, b.tipo_reservorio, b.profundidad, nombre_empresa, cuenca, provincia, yacimiento, b.fecha,
  prod_pet, coalesce(estado_operativo, 'Inactivo') AS estado_operativo, pred_prod_pet_final,
  CASE WHEN pred_prod_pet_final IS NOT NULL THEN 'Prediccion disponible' ELSE 'Sin prediccion disponible' END
    AS estado_prediccion,
  CASE WHEN pred_prod_pet_final IS NULL THEN 'Sin prediccion'
       ELSE CAST(CAST(round(CAST(pred_prod_pet_final AS DECIMAL(38,18)), 4) AS DECIMAL(38,4)) AS VARCHAR) END
    AS pred_display,
  coalesce(prediccion_confiable, false) AS prediccion_confiable,
  coalesce(motivo_prediccion, 'Sin prediccion disponible.') AS motivo_prediccion,
  coalesce(prediccion_confiable, false) AS mostrar_prediccion_en_ui,
  pred_prod_pet_final * 75.0 - 15000.0 AS margen_estimado_usd, m AS meses_al_cierre, {_STATUS} AS estado
FROM ({INVENTORY_BASE}) b
LEFT JOIN (SELECT *, {_MONTHS} AS m FROM ({_GATED})) g
  ON b.nombre_pozo = g.nombre_pozo AND b.tipo_reservorio = g.tipo_reservorio
 AND CAST(b.profundidad AS DOUBLE) IS NOT DISTINCT FROM g.profundidad"""

INVENTORY_ALERT_COUNT = f"""
SELECT count(*) FILTER (WHERE pred_prod_pet_final IS NOT NULL AND pred_prod_pet_final * 75.0 < 15000.0) AS pozos_alerta
FROM ({WELL_INVENTORY})"""

_TRAIN_SERIES = _series_from("2020-01-01", "2019-07-01")
MODELLING_ROWS = f"""
SELECT nombre_pozo, tipo_reservorio, profundidad, fecha, target,
  coalesce(target_lag_1, 0.0) AS target_lag_1, coalesce(target_lag_3, 0.0) AS target_lag_3,
  coalesce(target_lag_6, 0.0) AS target_lag_6, coalesce(target_roll_mean_6, 0.0) AS target_roll_mean_6,
  coalesce(target_roll_std_6, 0.0) AS target_roll_std_6, coalesce(edad_pozo_meses, 0) AS edad_pozo_meses
FROM ({_features(_restricted(_TRAIN_SERIES, _top(_TRAIN_SERIES, 1000, True)))})
WHERE in_window AND target_lag_6 IS NOT NULL AND target_roll_mean_6 IS NOT NULL"""

TIME_SERIES_FOLDS = f"""
SELECT {_KEY}, fecha, idx,
  CAST(CASE WHEN t > 0 AND idx >= n - 5 * t THEN 5 - floor((n - 1 - idx) / t) END AS INTEGER) AS fold_prueba
FROM (SELECT *, count(*) OVER () AS n, count(*) OVER () // 6 AS t
      FROM (SELECT {_KEY}, fecha,
              row_number() OVER (ORDER BY fecha, nombre_pozo, tipo_reservorio, profundidad NULLS FIRST) - 1 AS idx
            FROM ({MODELLING_ROWS})))"""

REGRESSION_METRICS = f"""
SELECT fold_prueba AS fold, count(*) AS n, sqrt(avg((target - target_lag_1) ^ 2)) AS rmse,
  avg(abs(target - target_lag_1)) AS mae,
  CASE WHEN var_pop(target) * count(*) <> 0
       THEN 1 - sum((target - target_lag_1) ^ 2) / (var_pop(target) * count(*)) END AS r2
FROM (SELECT m.*, f.fold_prueba FROM ({MODELLING_ROWS}) m JOIN ({TIME_SERIES_FOLDS}) f
        ON m.nombre_pozo = f.nombre_pozo AND m.tipo_reservorio = f.tipo_reservorio
       AND m.profundidad IS NOT DISTINCT FROM f.profundidad AND m.fecha = f.fecha)
WHERE fold_prueba IS NOT NULL GROUP BY 1"""

ECONOMIC_LIMIT_WELLS = f"""
SELECT {_KEY}, target_roll_mean_6 AS prod_predicha, 75.0 AS precio_bbl, 15000.0 AS opex_fijo,
  target_roll_mean_6 * 75.0 - 15000.0 AS margen_estimado,
  CASE WHEN target_roll_mean_6 * 75.0 - 15000.0 < 0 THEN 'Candidato a Cierre' ELSE 'Continuar Operacion' END
    AS estado_pozo
FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY fecha DESC) AS _k FROM ({MODELLING_ROWS}))
WHERE _k = 1"""

CLOSURE_STATUS_COUNTS = f"SELECT estado_pozo, count(*) AS n_pozos FROM ({ECONOMIC_LIMIT_WELLS}) GROUP BY 1"

REPORT_REVISIONS = f"""
SELECT {_GRAIN}, count(*) AS n_files, arg_min(source_file, (file_year, source_file)) AS winning_file,
  min(prod_pet) <> max(prod_pet) OR min(prod_gas) <> max(prod_gas) OR min(prod_agua) <> max(prod_agua)
    OR min(tef) <> max(tef) AS values_differ
FROM (SELECT source_file, file_year, {_GRAIN}, {_ROUNDED} FROM (
        SELECT source_file, file_year, {_GRAIN}, {_SUMS} FROM ({_LINES})
        WHERE fecha IS NOT NULL AND file_year BETWEEN 2015 AND 2026 GROUP BY source_file, file_year, {_GRAIN}))
GROUP BY {_GRAIN} HAVING count(*) >= 2"""

DUPLICATE_WELL_MONTHS = f"""
SELECT source_file, {_KEY}, fecha, prod_pet, n_copias
FROM (SELECT *, count(*) OVER (PARTITION BY source_file, {_KEY}, fecha) AS n_copias FROM ({PREPARED_REPORTS}))
WHERE n_copias > 1"""

_ALL_DATES_SERIES = f"""
SELECT {_KEY}, fecha, target, min(fecha) OVER (PARTITION BY {_KEY}) AS primera_fecha_pozo
FROM (SELECT nombre_pozo, tipo_reservorio, CAST(profundidad AS DOUBLE) AS profundidad, fecha,
        CAST(sum(prod_pet) AS DOUBLE) AS target
      FROM ({_FACT}) GROUP BY 1, 2, 3, 4)"""

NEXT_MONTH_FEATURES = f"""
SELECT nombre_pozo, tipo_reservorio, coalesce(profundidad, 0.0) AS profundidad, fecha_ultima_observada,
  fecha_prediccion,
  CAST(12 * (year(fecha_prediccion) - year(primera)) + (month(fecha_prediccion) - month(primera)) AS INTEGER)
    AS edad_pozo_meses,
  target_lag_1, target_lag_3, target_lag_6, target_roll_mean_6, target_roll_std_6, categoria, historia_meses_utilizada
FROM (SELECT {_KEY}, max(fecha) AS fecha_ultima_observada,
        CAST(date_trunc('month', max(fecha) + INTERVAL 1 MONTH) AS DATE) AS fecha_prediccion,
        min(primera_fecha_pozo) AS primera,
        max(CASE WHEN _k = 1 THEN target END) AS target_lag_1, max(CASE WHEN _k = 3 THEN target END) AS target_lag_3,
        CASE WHEN count(*) = 6 THEN max(CASE WHEN _k = 6 THEN target END) ELSE 0.0 END AS target_lag_6,
        avg(target) AS target_roll_mean_6, coalesce(stddev_samp(target), 0.0) AS target_roll_std_6,
        coalesce(upper(tipo_reservorio), 'NO_INFORMADO') AS categoria,
        CAST(count(*) AS INTEGER) AS historia_meses_utilizada
      FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY fecha DESC) AS _k FROM ({_ALL_DATES_SERIES}))
      WHERE _k <= 6 GROUP BY {_KEY} HAVING count(*) >= 3)"""

WATER_CUT_YEARLY_CHANGE = f"""
WITH y AS (SELECT anio, avg(water_cut_promedio) AS w FROM ({BASIN_YEARLY_WATER_CUT}) GROUP BY anio),
     c AS (SELECT CASE WHEN count(*) > 1 THEN arg_max(w, anio) - arg_min(w, anio) END AS cambio FROM y)
SELECT anio, w AS water_cut_sistema, cambio AS cambio_pp,
  CASE WHEN cambio > 0 THEN 'aumentó' WHEN cambio <= 0 THEN 'disminuyó' END AS tendencia
FROM y, c"""

PARETO_CHART_BASIN = f"""
WITH p AS ({BASIN_WELL_PARETO}),
     b AS (SELECT cuenca FROM p GROUP BY cuenca ORDER BY count(*) DESC, cuenca LIMIT 1)
SELECT cuenca, nombre_pozo, tipo_reservorio, profundidad, orden_pozo, prod_pet_total_pozo, pct_pozos, pct_prod_acumulada
FROM p JOIN b USING (cuenca)"""

COMPANY_UPTIME_HEATMAP = f"""
WITH u AS ({COMPANY_FIELD_MONTHLY_UPTIME}),
     t AS (SELECT nombre_empresa FROM u GROUP BY 1 ORDER BY sum(tef_total) DESC, nombre_empresa LIMIT 15),
     r AS (SELECT u.*, printf('%04d-%02d', anio, mes) AS periodo FROM u JOIN t USING (nombre_empresa)),
     p AS (SELECT DISTINCT periodo FROM r),
     a AS (SELECT nombre_empresa, periodo, avg(uptime_pct) AS v FROM r GROUP BY 1, 2)
SELECT t.nombre_empresa, p.periodo, coalesce(a.v, 0.0) AS uptime_pct
FROM t CROSS JOIN p LEFT JOIN a ON a.nombre_empresa = t.nombre_empresa AND a.periodo = p.periodo"""

VIEW_ROW_COUNTS = f"""
SELECT 'basin_yearly_oil_per_well' AS vista, (SELECT count(*) FROM ({BASIN_YEARLY_OIL_PER_WELL})) AS n_filas, 5 AS n_columnas
UNION ALL SELECT 'company_field_monthly_uptime', (SELECT count(*) FROM ({COMPANY_FIELD_MONTHLY_UPTIME})), 8
UNION ALL SELECT 'secondary_recovery_monthly', (SELECT count(*) FROM ({SECONDARY_RECOVERY_MONTHLY})), 7
UNION ALL SELECT 'basin_yearly_water_cut', (SELECT count(*) FROM ({BASIN_YEARLY_WATER_CUT})), 3
UNION ALL SELECT 'company_yearly_gor', (SELECT count(*) FROM ({COMPANY_YEARLY_GOR})), 6
UNION ALL SELECT 'basin_well_pareto', (SELECT count(*) FROM ({BASIN_WELL_PARETO})), 13
UNION ALL SELECT 'basin_pareto_summary', (SELECT count(*) FROM ({BASIN_PARETO_SUMMARY})), 6"""

LOWEST_MARGIN_WELLS = f"""
SELECT CAST(row_number() OVER (ORDER BY margen_estimado, nombre_pozo, tipo_reservorio, profundidad NULLS FIRST)
            AS INTEGER) AS posicion, {_KEY}, margen_estimado, estado_pozo
FROM ({ECONOMIC_LIMIT_WELLS}) ORDER BY posicion LIMIT 15"""

INVENTORY_FILTERED = f"""
SELECT CAST(row_number() OVER (ORDER BY estado_operativo, margen_estimado_usd NULLS LAST, nombre_pozo, tipo_reservorio,
                               profundidad NULLS FIRST, nombre_empresa, cuenca, provincia, yacimiento) AS INTEGER)
         AS posicion,
  {_KEY}, nombre_empresa, cuenca, estado_operativo, margen_estimado_usd, estado
FROM ({WELL_INVENTORY})"""

WELL_DETAIL_CARD = f"""
SELECT {_KEY}, nombre_empresa, cuenca, provincia, yacimiento, coalesce(CAST(profundidad AS DOUBLE), 0.0) AS profundidad_m,
  estado_prediccion, estado_operativo, motivo_prediccion, NOT prediccion_confiable AS aviso_inactividad
FROM ({WELL_INVENTORY})"""

# Query name -> SQL, for the queries whose result these statements give exactly.
BY_QUERY = {
    "prepare_reports": PREPARED_REPORTS,
    "normalize_company_names": NORMALIZED_COMPANY_NAMES,
    "derive_report_dates": DERIVED_REPORT_DATES,
    "file_batch_aggregate": FILE_BATCHES,
    "basin_yearly_oil_per_well": BASIN_YEARLY_OIL_PER_WELL,
    "company_field_monthly_uptime": COMPANY_FIELD_MONTHLY_UPTIME,
    "secondary_recovery_monthly": SECONDARY_RECOVERY_MONTHLY,
    "well_monthly_water_cut": WELL_MONTHLY_WATER_CUT,
    "company_yearly_gor": COMPANY_YEARLY_GOR,
    "basin_well_pareto": BASIN_WELL_PARETO,
    "basin_pareto_summary": BASIN_PARETO_SUMMARY,
    "basin_monthly_water_cut": BASIN_MONTHLY_WATER_CUT,
    "basin_yearly_water_cut": BASIN_YEARLY_WATER_CUT,
    "well_activity_span": WELL_ACTIVITY_SPAN,
    "well_monthly_boe": WELL_MONTHLY_BOE,
    "gor_class_mix": GOR_CLASS_MIX,
    "latest_month_oil": LATEST_MONTH_OIL,
    "top_water_cut_basins": TOP_WATER_CUT_BASINS,
    "dq_negative_oil": NEGATIVE_OIL_ROWS,
    "recent_load_runs": RECENT_LOAD_RUNS,
    "catalog_discover": CATALOG_DISCOVERY,
    "monthly_well_series": MONTHLY_WELL_SERIES,
    "well_lag_features": WELL_LAG_FEATURES,
    "well_zero_streak": WELL_ZERO_STREAK,
    "well_age_months": WELL_AGE_MONTHS,
    "last_twelve_months": LAST_TWELVE_MONTHS,
    "latest_month_uptime": LATEST_MONTH_UPTIME,
    "well_rolling_features": WELL_ROLLING_FEATURES,
    "inventory_base": INVENTORY_BASE,
    "filter_options": FILTER_OPTIONS,
    "top_wells_by_target": TOP_WELLS_BY_TARGET,
    "latest_feature_row": LATEST_FEATURE_ROW,
    "operational_state": OPERATIONAL_STATE,
    "forecast_gating": FORECAST_GATING,
    "closure_outlook": CLOSURE_OUTLOOK,
    "well_inventory": WELL_INVENTORY,
    "inventory_alert_count": INVENTORY_ALERT_COUNT,
    "time_series_folds": TIME_SERIES_FOLDS,
    "regression_metrics": REGRESSION_METRICS,
    "economic_limit_wells": ECONOMIC_LIMIT_WELLS,
    "closure_status_counts": CLOSURE_STATUS_COUNTS,
    "report_revisions": REPORT_REVISIONS,
    "dq_duplicate_well_month": DUPLICATE_WELL_MONTHS,
    "next_month_features": NEXT_MONTH_FEATURES,
    "water_cut_yearly_change": WATER_CUT_YEARLY_CHANGE,
    "pareto_chart_basin": PARETO_CHART_BASIN,
    "company_uptime_heatmap": COMPANY_UPTIME_HEATMAP,
    "view_row_counts": VIEW_ROW_COUNTS,
    "lowest_margin_wells": LOWEST_MARGIN_WELLS,
    "inventory_filtered": INVENTORY_FILTERED,
    "well_detail_card": WELL_DETAIL_CARD,
}
