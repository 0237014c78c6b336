"""Reports of one year read that year's partition of a written fact only (made-up rows)."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from wellspark.operators import executive, views
from wellspark.schema import FACT_YEAR
from wellspark.session import shared_dir


def test_a_date_range_chooses_partitions(spark):
    rows = [(dt.date(year, 1, 1), "C", float(year)) for year in (2019, 2020, 2021)]
    path = f"{shared_dir(spark)}/test-pruning-{uuid.uuid4().hex}"
    (spark.createDataFrame(rows, "fecha date, cuenca string, prod_pet double").withColumn(FACT_YEAR, F.year("fecha"))
     .write.partitionBy(FACT_YEAR).parquet(path))
    year = views.in_window(spark.read.parquet(path), "2020-01-01", "2021-01-01")
    assert [tuple(r) for r in year.collect()] == [rows[1]]
    assert {name.split(f"{FACT_YEAR}=")[1][:4] for name in
            [r[0] for r in year.select(F.input_file_name()).collect()]} == {"2020"}
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert FACT_YEAR in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_heatmap_has_all_periods_of_the_top_companies(spark):
    rows = [("A", 2020, 1, 9.0, 50.0), ("A", 2020, 1, 1.0, 100.0), ("B", 2020, 3, 5.0, 40.0), ("B", 2020, 1, 0.0, None),
            ("LAST", 2020, 4, 1.0, 10.0)]
    uptime = spark.createDataFrame(rows, "nombre_empresa string, anio int, mes int, tef_total double, uptime_pct double")
    assert {tuple(r) for r in executive.company_uptime_heatmap(uptime, 2).collect()} == {
        ("A", "2020-01", 75.0), ("A", "2020-03", 0.0), ("B", "2020-01", 0.0), ("B", "2020-03", 40.0)}
    assert executive.company_uptime_heatmap(uptime.limit(0)).count() == 0
