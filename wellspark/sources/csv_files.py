"""Yearly CSV files whose separator, encoding and column names vary by year.

Each file is read by Spark's CSV reader as all-text columns.  One pass over the
file's lines tells whether all of it is valid UTF-8 and whether quoted fields
hold line breaks; only files that do are read without being split.  The header
gives the separator and the columns, by the names that publishers have used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.text import header_key
from wellspark.schema import RAW_COLUMNS

SEPARATORS = [",", ";", "\t"]

# Names of each raw column in the published files; the first one present is used.
COLUMN_ALIASES = {
    "anio": ["anio", "ano"],
    "mes": ["mes"],
    "fecha": ["fecha", "fecha_produccion", "fecha_medicion", "periodo"],
    "empresa": ["empresa", "operador", "empresa_operadora", "concesionario"],
    "cuenca": ["cuenca"],
    "provincia": ["provincia"],
    "yacimiento": ["yacimiento", "campo", "nombre_yacimiento"],
    "pozo": ["pozo", "nombre_pozo", "idpozo", "id_pozo", "sigla"],
    "tipo_reservorio": ["tipo_reservorio", "tipo_de_recurso", "tipo_recurso"],
    "profundidad": ["profundidad", "prof_total"],
    "prod_pet": ["prod_pet", "petroleo", "petroleo_m3", "prod_pet_m3"],
    "prod_gas": ["prod_gas", "gas", "gas_m3", "prod_gas_m3"],
    "prod_agua": ["prod_agua", "agua", "agua_m3", "prod_agua_m3"],
    "iny_pet": ["iny_pet", "iny_pet_m3", "inyeccion_petroleo", "petroleo_iny"],
    "iny_gas": ["iny_gas", "iny_gas_m3", "inyeccion_gas", "gas_iny"],
    "iny_agua": ["iny_agua", "iny_agua_m3", "inyeccion_agua", "agua_iny"],
    "tef": ["tef", "tiempo_efectivo", "factor_efectivo", "dias_efectivos"],
    "latitud": ["latitud", "latitude", "coord_y", "coordenada_y", "coordenada_lat", "y"],
    "longitud": ["longitud", "longitude", "coord_x", "coordenada_x", "coordenada_lon", "x"],
}


def inspect(spark: SparkSession, path: str) -> tuple[str, str, bool]:
    """(header line, encoding, whether quoted fields hold line breaks) of a file, from all of its lines."""
    lines = spark.read.text(path)  # keeps every byte, whatever the encoding
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    found = lines.agg(F.min(F.is_valid_utf8("value")).alias("utf8"), F.max(quotes % 2).alias("open")).first()
    encoding = "ISO-8859-1" if found["utf8"] is False else "UTF-8"
    first = lines.select(F.col("value").cast("binary")).first()
    header = bytes(first[0]).decode(encoding) if first else ""
    return header.lstrip("\ufeff"), encoding, bool(found["open"])


def detect_separator(line: str) -> str:
    """The separator that splits the header into the most fields."""
    return max(SEPARATORS, key=lambda sep: len(line.split(sep)))


def canonical_names(columns: list[str]) -> dict[str, str]:
    """Map canonical column -> source column, by the alias lists."""
    normalised = {}
    for c in columns:
        key = header_key(c)
        if key in normalised:
            raise ValueError(f"columns {normalised[key]!r} and {c!r} normalise to the same name {key!r}")
        normalised[key] = c
    out = {}
    for canonical, aliases in COLUMN_ALIASES.items():
        for alias in aliases:
            if alias in normalised:
                out[canonical] = normalised[alias]
                break
    return out


def read_yearly_file(spark: SparkSession, path: str, source_file: str | None = None) -> DataFrame:
    header, encoding, broken_lines = inspect(spark, path)
    df = (spark.read.option("header", True).option("sep", detect_separator(header)).option("encoding", encoding)
          .option("escape", "\"").option("inferSchema", False).option("multiLine", broken_lines).csv(path))
    mapping = canonical_names(df.columns)
    cols = [F.lit(source_file or path.rsplit("/", 1)[-1]).alias("source_file")]
    for c in RAW_COLUMNS[1:]:
        cols.append((F.col(f"`{mapping[c]}`") if c in mapping else F.lit(None)).cast("string").alias(c))
    return df.select(*cols)


def read_yearly_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All files under the canonical raw columns, unioned (one Spark read per file layout)."""
    frames = [read_yearly_file(spark, p) for p in paths]
    if not frames:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
