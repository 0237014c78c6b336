"""Jobs for the per-well series, forecasting features, rules and economics.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame built
on the resolved fact of ``reports.fact``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions import rules
from wellspark.operators import inventory, series
from wellspark.plans import store
from wellspark.plans.reports import fact, report_inputs
from wellspark.schema import WELL_KEY

TRAINING_START = "2020-01-01"
TRAINING_TOP_N = 1000
DASHBOARD_TOP_N = 2000


def default_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.monthly_well_series(fact(spark, source_dir))


def monthly_well_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return default_series(spark, source_dir)


def top_wells_by_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.top_wells_by_target(default_series(spark, source_dir), n=TRAINING_TOP_N)


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.feature_set(default_series(spark, source_dir))


def well_lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    s = series.add_lags(default_series(spark, source_dir))
    return s.select(*WELL_KEY, "fecha", "target", "target_lag_1", "target_lag_3", "target_lag_6")


def well_rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    s = series.add_rolling(default_series(spark, source_dir))
    return s.select(*WELL_KEY, "fecha", "target_roll_mean_6", "target_roll_std_6")


def well_zero_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    s = series.add_zero_streak(default_series(spark, source_dir))
    return s.select(*WELL_KEY, "fecha", "streak_ceros")


def well_age_months(spark: SparkSession, source_dir: str) -> DataFrame:
    s = series.add_age(default_series(spark, source_dir))
    return s.select(*WELL_KEY, "fecha", "edad_pozo_meses")


def reservoir_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.reservoir_one_hot(default_series(spark, source_dir))


def well_feature_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return _features(spark, source_dir)


def training_frame(fact_df: DataFrame, top_n: int | None = TRAINING_TOP_N, start: str = TRAINING_START) -> DataFrame:
    """Modelling rows of the training setup: window from ``start``, top wells including history."""
    s = series.monthly_well_series(fact_df, start=start)
    if top_n is not None:
        s = series.restrict_to_wells(s, series.top_wells_by_target(s, n=top_n, include_history=True))
    return series.modelling_frame(series.feature_set(s))


def modelling_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling frame, written once per input state (it feeds several fits)."""
    return store.materialized(spark, "modelling_frame", report_inputs(source_dir),
                              lambda: training_frame(fact(spark, source_dir)))


def time_series_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return store.materialized(spark, "folds", report_inputs(source_dir),
                              lambda: series.time_series_folds(modelling_frame(spark, source_dir)))


def next_month_features(spark: SparkSession, source_dir: str) -> DataFrame:
    s = series.monthly_well_series(fact(spark, source_dir), start=None, end=None)
    return series.next_month_features(s)


def last_twelve_months(spark: SparkSession, source_dir: str) -> DataFrame:
    s = default_series(spark, source_dir).where(F.col("in_window"))
    return series.latest_rows(s, 12).select(*WELL_KEY, "fecha", "target", "orden")


def latest_rows_of(fact_df: DataFrame, top_n: int | None = DASHBOARD_TOP_N) -> DataFrame:
    """Latest usable in-window feature row of each top well (nulls kept), as the dashboard scores it."""
    s = series.monthly_well_series(fact_df)
    if top_n is not None:
        s = series.restrict_to_wells(s, series.top_wells_by_target(s, n=top_n, include_history=False))
    usable = series.usable_rows(series.feature_set(s))
    return series.latest_rows(usable, 1).select(
        *WELL_KEY, "fecha", "target", "target_lag_1", "target_lag_3", "target_lag_6", "target_roll_mean_6",
        "target_roll_std_6", "streak_ceros", "edad_pozo_meses", "res",
    )


def latest_feature_row(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_rows_of(fact(spark, source_dir)).drop("res")


def operational_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.operational_state(latest_feature_row(spark, source_dir))


def _stand_in_gated(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.gate(latest_feature_row(spark, source_dir), F.col("target_roll_mean_6"))


def forecast_gating(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stand_in_gated(spark, source_dir).select(*WELL_KEY, *inventory.SCORED_COLUMNS)


def closure_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.closure_outlook(_stand_in_gated(spark, source_dir))


def economic_limit_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.economic_limit(training_frame(fact(spark, source_dir)))


def lowest_margin_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.lowest_margin_wells(economic_limit_wells(spark, source_dir))


def closure_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.closure_status_counts(economic_limit_wells(spark, source_dir))


def inventory_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_base(fact(spark, source_dir))


def well_inventory(spark: SparkSession, source_dir: str, price: float = rules.DEFAULT_PRICE,
                   opex: float = rules.DEFAULT_OPEX) -> DataFrame:
    f = fact(spark, source_dir)
    gated = inventory.gate(latest_rows_of(f), F.col("target_roll_mean_6"))
    return inventory.well_inventory(inventory.inventory_base(f), gated, price, opex)


def inventory_alert_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.inventory_alert_count(well_inventory(spark, source_dir))


def inventory_filtered(spark: SparkSession, source_dir: str, cuenca: str = inventory.ALL,
                       empresa: str = inventory.ALL) -> DataFrame:
    return inventory.inventory_filtered(well_inventory(spark, source_dir), cuenca, empresa)


def well_detail_card(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.well_detail_card(well_inventory(spark, source_dir))


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.filter_options(inventory_base(spark, source_dir))


def missing_report_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.missing_report_months(fact(spark, source_dir))


def well_decline_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.well_decline_rate(series.monthly_well_series(fact(spark, source_dir), start=None, end=None))
