"""Open-data catalogue: pick the yearly production file of each year.

The catalogue is a list of resources (name, description, format, url, id,
position).  Discovery is a filter plus one aggregation per year, so it works
the same on a catalogue of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.schema import MAX_FILE_YEAR, MIN_FILE_YEAR

YEAR_PATTERN = "20[1-2][0-9]"


def catalog_discover(resources: DataFrame, min_year: int = MIN_FILE_YEAR, max_year: int = MAX_FILE_YEAR,
                     group: tuple[str, ...] = ()) -> DataFrame:
    """(anio, url) of the well production CSV of each year; the entry listed last wins.

    ``group`` names columns within which entries are compared, if there are several catalogues.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit(""))))
    is_csv = (F.lower(F.coalesce("format", F.lit(""))) == "csv") | F.lower(F.coalesce("url", F.lit(""))).contains(".csv")
    about_wells = text.contains("pozo") & text.contains("produ")
    candidates = resources.where(is_csv & about_wells & (F.col("url") != ""))
    joined = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ["name", "description", "url", "resource_id"]])
    years = F.transform(F.regexp_extract_all(joined, F.lit(YEAR_PATTERN), 0), lambda y: y.cast("int"))
    first = F.get(F.filter(years, lambda y: y.between(min_year, max_year)), 0)
    dated = candidates.withColumn("anio", first).where(F.col("anio").isNotNull())
    return dated.groupBy(*group, "anio").agg(F.max_by("url", "position").alias("url"))


def catalog_json_discover(answers: DataFrame, min_year: int = MIN_FILE_YEAR, max_year: int = MAX_FILE_YEAR) -> DataFrame:
    """(response_id, anio, url) from catalogue answers in JSON; answers that can't be read give no row."""
    body = F.expr("try_parse_json(body)")
    good = answers.select("response_id", body.alias("b")).where(
        # Text and numbers would be read as true, too.
        F.expr("schema_of_variant(try_variant_get(b, '$.success', 'variant')) = 'BOOLEAN'")
        & F.expr("try_variant_get(b, '$.success', 'boolean')"))
    listed = good.select("response_id", F.posexplode(F.expr("try_variant_get(b, '$.result.resources', 'array<variant>')")))
    entries = listed.where(F.expr("schema_of_variant(col)").startswith("OBJECT"))
    parts = {"resource_id": "id", "name": "name", "description": "description", "format": "format", "url": "url"}
    resources = entries.select("response_id", F.col("pos").alias("position"), *(
        F.expr(f"try_variant_get(col, '$.{source}', 'string')").alias(name) for name, source in parts.items()))
    return catalog_discover(resources, min_year, max_year, ("response_id",))


def answers_without_address(answers: DataFrame) -> DataFrame:
    """response_id of the answers that gave no address, for which the fallback list can serve."""
    return answers.select("response_id").join(catalog_json_discover(answers), "response_id", "left_anti")


def fallback_urls(spark: SparkSession, template: str, min_year: int = MIN_FILE_YEAR,
                  max_year: int = MAX_FILE_YEAR) -> DataFrame:
    """Fixed year-to-address list built from an address template with a ``{year}`` field."""
    years = spark.range(min_year, max_year + 1).select(F.col("id").cast("int").alias("anio"))
    before, _, after = template.partition("{year}")
    return years.select("anio", F.concat(F.lit(before), F.col("anio").cast("string"), F.lit(after)).alias("url"))


def urls_with_fallback(discovered: DataFrame, fallback: DataFrame) -> DataFrame:
    """Discovered addresses; when the catalogue yields nothing, the fixed list instead."""
    if discovered.limit(1).count() > 0:
        return discovered.withColumn("origen", F.lit("catalogo"))
    return fallback.withColumn("origen", F.lit("lista_fija"))
