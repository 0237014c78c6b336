"""Training, validation and scoring jobs of the decline forecast.

Training runs once per input state: the trees, the out-of-fold predictions and
the fold metrics are written as tables under the shared folder, keyed by the
input fingerprint and the model settings.  Scoring jobs load
the saved model (training it first if it is not there yet), so the dashboard,
the batch forecast and the chart frames reuse one fitted model.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions import rules
from wellspark.operators import executive, forecast, inventory, series, views
from wellspark.plans import store
from wellspark.plans.features import latest_rows_of, modelling_frame, time_series_folds
from wellspark.plans.reports import fact, report_inputs
from wellspark.schema import WELL_KEY
from wellspark.session import shared_dir


def _categories(frame: DataFrame) -> list[str]:
    return series.reservoir_categories(frame)


def _numbered_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.join_months(modelling_frame(spark, source_dir),
                              time_series_folds(spark, source_dir).select(*WELL_KEY, "fecha", "idx", "fold_prueba"))


def validation(spark: SparkSession, source_dir: str, trees: int = forecast.CV_TREES) -> tuple[DataFrame, DataFrame]:
    """(out-of-fold predictions, fold metrics), written once per input state and tree count."""
    inputs, tag = report_inputs(source_dir), forecast.settings_tag(trees)
    keyed = _numbered_rows(spark, source_dir)
    grown = store.materialized(spark, f"fold_models-{tag}", inputs,
                               lambda: forecast.fit_folds(keyed, _categories(keyed), trees))
    oof = store.materialized(spark, f"oof_predictions-{tag}", inputs, lambda: forecast.out_of_fold(keyed, grown))
    metrics = store.materialized(spark, f"fold_metrics-{tag}", inputs, lambda: forecast.fold_metrics_frame(keyed, oof))
    return oof, metrics


def saved_model(spark: SparkSession, source_dir: str, trees: int = forecast.FINAL_TREES) -> forecast.Model:
    """Load the final model, fitting it on all modelling rows and saving it first if needed."""
    def build() -> DataFrame:
        frame = modelling_frame(spark, source_dir)
        return forecast.fit(frame, _categories(frame), trees)

    return forecast.load(store.materialized(spark, f"final_model-{forecast.settings_tag(trees)}", report_inputs(source_dir), build))


def train_decline_forecast(spark: SparkSession, source_dir: str, cv_trees: int = forecast.CV_TREES,
                           final_trees: int = forecast.FINAL_TREES) -> DataFrame:
    """Validate with five expanding folds, fit and save the final model; return fold metrics.

    The final fit does not depend on the validation, so both run at the same time.
    """
    time_series_folds(spark, source_dir)  # writes the rows that both read
    with ThreadPoolExecutor(max_workers=2) as pool:
        final = pool.submit(saved_model, spark, source_dir, final_trees)
        _, metrics = validation(spark, source_dir, cv_trees)
        final.result()
    return metrics


def forecast_out_of_fold_predictions(spark: SparkSession, source_dir: str,
                                     cv_trees: int = forecast.CV_TREES) -> DataFrame:
    oof, _ = validation(spark, source_dir, cv_trees)
    return oof.select(*WELL_KEY, "fecha", "fold_prueba", "target", "pred_target")


def forecast_feature_importance(spark: SparkSession, source_dir: str,
                                final_trees: int = forecast.FINAL_TREES) -> DataFrame:
    pairs = forecast.feature_importance(saved_model(spark, source_dir, final_trees))
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(name, float(imp), i + 1) for i, (name, imp) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rango int")


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact fold metrics of the naive forecast (previous month's value)."""
    frame = modelling_frame(spark, source_dir)
    keyed = series.join_months(frame, time_series_folds(spark, source_dir).select(*WELL_KEY, "fecha", "fold_prueba"))
    return forecast.regression_metrics(keyed.where(F.col("fold_prueba").isNotNull()), "target_lag_1")


def scored_latest(spark: SparkSession, source_dir: str, final_trees: int = forecast.FINAL_TREES,
                  top_n: int | None = 2000) -> DataFrame:
    """Latest feature row of each top well, scored by the saved model and gated by the rules."""
    model = saved_model(spark, source_dir, final_trees)
    latest = latest_rows_of(fact(spark, source_dir), top_n)
    scored = forecast.predict(model, latest, out="_model_pred")
    return inventory.gate(scored, F.col("_model_pred")).drop("_model_pred")


def score_latest_wells(spark: SparkSession, source_dir: str, final_trees: int = forecast.FINAL_TREES) -> DataFrame:
    return scored_latest(spark, source_dir, final_trees).select(
        *WELL_KEY, "fecha", "target", *inventory.SCORED_COLUMNS)


def next_month_forecast(spark: SparkSession, source_dir: str, final_trees: int = forecast.FINAL_TREES) -> DataFrame:
    model = saved_model(spark, source_dir, final_trees)
    s = series.monthly_well_series(fact(spark, source_dir), start=None, end=None)
    rows = series.next_month_features(s)
    scored = forecast.predict(model, forecast.with_category_flags(rows), out="_p")
    return scored.select(
        *WELL_KEY, "fecha_ultima_observada", "fecha_prediccion", "historia_meses_utilizada",
        F.round(F.greatest(F.col("_p"), F.lit(0.0)), 4).alias("pred_prod_pet"),
    )


def production_outlook(spark: SparkSession, source_dir: str, final_trees: int = forecast.FINAL_TREES) -> DataFrame:
    """Forecast of each of the twelve months after every well's last report."""
    s = series.monthly_well_series(fact(spark, source_dir), start=None, end=None)
    return forecast.outlook(saved_model(spark, source_dir, final_trees), series.next_month_rows(s))


def well_forecast_series(spark: SparkSession, source_dir: str, final_trees: int = forecast.FINAL_TREES) -> DataFrame:
    """Every in-window series row with a model prediction where six months of lag exist."""
    model = saved_model(spark, source_dir, final_trees)
    s = series.monthly_well_series(fact(spark, source_dir), history_months=0, first_date="window")
    feats = series.feature_set(s)
    scored = forecast.predict(model, feats, out="_p")
    return scored.select(*WELL_KEY, "fecha", "target", "target_lag_6",
                         F.when(F.col("target_lag_6").isNotNull(), F.col("_p")).alias("pred_target"))


def decline_curves_top_wells(spark: SparkSession, source_dir: str, cv_trees: int = forecast.CV_TREES,
                             n_wells: int = 10, months: int = 12) -> DataFrame:
    frame = modelling_frame(spark, source_dir)
    oof, _ = validation(spark, source_dir, cv_trees)
    top = series.top_wells_by_target(frame.withColumn("in_window", F.lit(True)), n=n_wells)
    rows = series.restrict_to_wells(frame, top).select(*WELL_KEY, "fecha", "target")
    rows = series.latest_rows(rows, months)
    with_pred = series.join_months(rows, oof.select(*WELL_KEY, "fecha", "pred_target"), "left")
    long = with_pred.unpivot([*WELL_KEY, "fecha"], ["target", "pred_target"], "serie", "produccion")
    return long.select(*WELL_KEY, "fecha",
                       F.when(F.col("serie") == "target", "Real").otherwise("Predicha").alias("serie"),
                       "produccion")


def dashboard_frames(spark: SparkSession, source_dir: str, price: float = rules.DEFAULT_PRICE,
                     opex: float = rules.DEFAULT_OPEX, final_trees: int = forecast.FINAL_TREES
                     ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Inventory scored with the saved model plus the headline KPIs, from one scoring of the wells."""
    f = fact(spark, source_dir)
    scored = store.materialized(spark, f"scored_latest-{forecast.settings_tag(final_trees)}", report_inputs(source_dir),
                                lambda: scored_latest(spark, source_dir, final_trees))
    inv = inventory.well_inventory(inventory.inventory_base(f), scored, price, opex)
    kpis = {
        "latest_month_oil": executive.latest_month_oil(f),
        "latest_month_uptime": executive.latest_month_uptime(views.company_field_monthly_uptime(f)),
        "inventory_alert_count": inventory.inventory_alert_count(inv, price, opex),
    }
    return inv, kpis


def dashboard_inventory(spark: SparkSession, source_dir: str, price: float = rules.DEFAULT_PRICE,
                        opex: float = rules.DEFAULT_OPEX) -> DataFrame:
    """The inventory; the headline KPIs of the same scoring are written beside it as one row each."""
    inv, kpis = dashboard_frames(spark, source_dir, price, opex)
    folder = os.path.join(shared_dir(spark), "wellspark", "dashboard", uuid.uuid4().hex)
    for name, kpi in kpis.items():
        kpi.write.parquet(os.path.join(folder, name))
    return inv.select(*WELL_KEY, "nombre_empresa", "cuenca", "provincia", "yacimiento", "fecha", "prod_pet",
                      "estado_operativo", "pred_prod_pet_final", "estado_prediccion", "margen_estimado_usd",
                      "meses_al_cierre", "estado")


def well_chart_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    inv, _ = dashboard_frames(spark, source_dir)
    return inventory.well_chart_frame(inv, well_forecast_series(spark, source_dir))

