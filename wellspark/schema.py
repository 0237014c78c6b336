"""Column names, defaults and types shared by every job.

The raw report lines arrive as text; the star schema holds one fact table at the
grain below plus four dimensions.  A well is identified by its natural key
(name, reservoir type, depth) where a missing depth counts as one value.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Measures of a monthly report line, in storage order.
MEASURES = ["prod_pet", "prod_gas", "prod_agua", "iny_pet", "iny_gas", "iny_agua", "tef"]

# Natural key of a well.
WELL_KEY = ["nombre_pozo", "tipo_reservorio", "profundidad"]

# Natural grain of the monthly production fact.
GRAIN = ["fecha", "nombre_empresa", "cuenca", "provincia", "yacimiento"] + WELL_KEY

# Text defaults applied when a value is null or blank.
TEXT_DEFAULTS = {
    "nombre_empresa": "NO INFORMADA",
    "cuenca": "NO INFORMADA",
    "provincia": "NO INFORMADA",
    "yacimiento": "NO INFORMADO",
    "tipo_reservorio": "NO INFORMADO",
    "nombre_pozo": "POZO_DESCONOCIDO",
}

# Raw text column that feeds each prepared text column.
RAW_TEXT_SOURCE = {
    "nombre_empresa": "empresa",
    "cuenca": "cuenca",
    "provincia": "provincia",
    "yacimiento": "yacimiento",
    "nombre_pozo": "pozo",
    "tipo_reservorio": "tipo_reservorio",
}

# Years whose files the load accepts.
MIN_FILE_YEAR = 2015
MAX_FILE_YEAR = 2026

# Reporting window used by the business views: [start, end).
WINDOW_START = "2015-01-01"
WINDOW_END = "2027-01-01"

# Partition column of the written fact: the year of ``fecha``.
FACT_YEAR = "fecha_anio"

MEASURE_TYPE = T.DecimalType(18, 4)
DEPTH_TYPE = T.DecimalType(12, 2)
# Exact type used to parse measure text before summing (rounded to MEASURE_TYPE after the sum).
PARSE_TYPE = T.DecimalType(38, 12)
# Type of aggregated measures in the views.
SUM_TYPE = T.DecimalType(28, 4)

RAW_COLUMNS = [
    "source_file", "anio", "mes", "fecha", "empresa", "cuenca", "provincia", "yacimiento", "pozo",
    "tipo_reservorio", "profundidad", "prod_pet", "prod_gas", "prod_agua", "iny_pet", "iny_gas",
    "iny_agua", "tef", "latitud", "longitud",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

FACT_NATURAL_SCHEMA = T.StructType(
    [T.StructField("fecha", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ["nombre_empresa", "cuenca", "provincia", "yacimiento",
                                                  "nombre_pozo", "tipo_reservorio"]]
    + [T.StructField("profundidad", DEPTH_TYPE)]
    + [T.StructField(m, MEASURE_TYPE) for m in MEASURES]
)

DIM_EMPRESA_SCHEMA = T.StructType([
    T.StructField("id_empresa", T.LongType(), False),
    T.StructField("nombre_empresa", T.StringType(), False),
])
DIM_GEOGRAFIA_SCHEMA = T.StructType([
    T.StructField("id_geo", T.LongType(), False),
    T.StructField("cuenca", T.StringType(), False),
    T.StructField("provincia", T.StringType(), False),
    T.StructField("yacimiento", T.StringType(), False),
])
DIM_POZO_SCHEMA = T.StructType([
    T.StructField("id_pozo", T.LongType(), False),
    T.StructField("nombre_pozo", T.StringType(), False),
    T.StructField("tipo_reservorio", T.StringType(), False),
    T.StructField("profundidad", DEPTH_TYPE, True),
])
DIM_TIEMPO_SCHEMA = T.StructType([
    T.StructField("fecha", T.DateType(), False),
    T.StructField("anio", T.ShortType(), False),
    T.StructField("mes", T.ShortType(), False),
    T.StructField("trimestre", T.ShortType(), False),
    T.StructField("semestre", T.ShortType(), False),
])
FACT_SCHEMA = T.StructType(
    [T.StructField("fecha", T.DateType(), False),
     T.StructField("id_empresa", T.LongType(), False),
     T.StructField("id_geo", T.LongType(), False),
     T.StructField("id_pozo", T.LongType(), False)]
    + [T.StructField(m, MEASURE_TYPE, False) for m in MEASURES]
)
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("records_loaded", T.LongType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("created_at", T.TimestampType(), False),
])
