"""Per-well monthly series and forecasting features.

The fact is summed per well and month before it is partitioned by well, so lines
without a well name, which count as one well and may be very many, become one row
a month like any other well's.  Every later window (first date, lags, rolling
statistics, zero streak, latest rows) reuses that partitioning, and none holds more
rows than there are months.

Lags and rolling windows count rows, not calendar months: a missing month is
skipped over, never filled.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.dates import months_between_calendar
from wellspark.operators.ordering import global_index
from wellspark.schema import WELL_KEY, WINDOW_END, WINDOW_START

ALLOWED_TARGETS = ("prod_pet", "prod_gas", "prod_agua")
UNKNOWN_RESERVOIR = "NO_INFORMADO"


def well_window() -> Window:
    return Window.partitionBy(*WELL_KEY).orderBy("fecha")


def well_order() -> list[Column]:
    """Total order of wells: name, reservoir type, depth (null first)."""
    return [F.col("nombre_pozo").asc(), F.col("tipo_reservorio").asc(), F.col("profundidad").asc_nulls_first()]


def check_target(measure: str) -> None:
    if measure not in ALLOWED_TARGETS:
        raise ValueError(f"target_col must be one of {ALLOWED_TARGETS}, got {measure!r}")


def monthly_well_series(fact: DataFrame, start: str | None = WINDOW_START, end: str | None = WINDOW_END,
                        history_months: int = 6, measure: str = "prod_pet",
                        first_date: str = "history") -> DataFrame:
    """One row per (well, month) with the target measure, first production date and in-window flag.

    ``start``/``end`` of None means no window (all dates, every row in window).
    ``first_date`` is ``"history"`` (smallest date over the whole fact) or
    ``"window"`` (smallest date among the rows kept).
    """
    check_target(measure)
    if first_date not in ("history", "window"):
        raise ValueError("first_date must be 'history' or 'window'")
    # Depth becomes double before the shuffle on the well key, so every later
    # window partitions on exactly the same columns (decimal(12,2) to double is one-to-one).
    per_month = (
        fact.select("nombre_pozo", "tipo_reservorio", F.col("profundidad").cast("double").alias("profundidad"),
                    "fecha", measure)
        .groupBy(*WELL_KEY, "fecha")
        .agg(F.sum(measure).cast("double").alias("target"))
    )
    per_well = Window.partitionBy(*WELL_KEY)
    if first_date == "history":
        per_month = per_month.withColumn("primera_fecha_pozo", F.min("fecha").over(per_well))
    if start is not None:
        lower = F.add_months(F.lit(start).cast("date"), -history_months)
        kept = per_month.where((F.col("fecha") >= lower) & (F.col("fecha") < F.lit(end).cast("date")))
        in_window = (F.col("fecha") >= F.lit(start).cast("date")) & (F.col("fecha") < F.lit(end).cast("date"))
    else:
        kept = per_month
        in_window = F.lit(True)
    if first_date == "window":
        kept = kept.withColumn("primera_fecha_pozo", F.min("fecha").over(per_well))
    return kept.select(
        "nombre_pozo", "tipo_reservorio", "profundidad",
        "fecha", "target", "primera_fecha_pozo", in_window.alias("in_window"),
    )


def top_wells_by_target(series: DataFrame, n: int | None = 1000, include_history: bool = False) -> DataFrame:
    """The n wells with the largest summed target (all wells when n is None), ranked 1..n.

    Uses a distributed top-k (each partition keeps its best n), so only n rows
    ever meet in one place.
    """
    if n is not None and n <= 0:
        raise ValueError("top_n_pozos must be positive")
    rows = series if include_history else series.where(F.col("in_window"))
    # Monthly targets are decimal sums with 4 places; summing them back as decimals keeps
    # the totals exact, so the ranking does not depend on the order of a float sum.
    exact = F.round(F.col("target"), 4).cast("decimal(38,4)")
    totals = rows.groupBy(*WELL_KEY).agg(F.sum(exact).cast("double").alias("total"))
    order = [F.col("total").desc()] + well_order()
    if n is None:
        ranked = global_index(totals, order, index_col="_idx")
        return ranked.select((F.col("_idx") + 1).cast("int").alias("posicion"), *WELL_KEY, "total")
    top = totals.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("posicion"), *WELL_KEY, "total")


def restrict_to_wells(df: DataFrame, wells: DataFrame) -> DataFrame:
    """Rows of ``df`` whose well is in ``wells`` (null depth equal to null).

    ``wells`` may have any size: Spark broadcasts a short list and shuffles a long one.
    """
    keys = wells.select(*[F.col(c).alias(f"_w_{c}") for c in WELL_KEY])
    cond = None
    for c in WELL_KEY:
        term = df[c].eqNullSafe(keys[f"_w_{c}"])
        cond = term if cond is None else cond & term
    return df.join(keys, cond, "left_semi")


def add_lags(series: DataFrame, lags: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    w = well_window()
    return series.select("*", *[F.lag("target", k).over(w).alias(f"target_lag_{k}") for k in lags])


def add_rolling(series: DataFrame, window: int = 6, min_periods: int = 3) -> DataFrame:
    frame = well_window().rowsBetween(-window, -1)
    enough = F.count("target").over(frame) >= min_periods
    return series.select(
        "*",
        F.when(enough, F.avg("target").over(frame)).alias(f"target_roll_mean_{window}"),
        F.when(enough, F.stddev_samp("target").over(frame)).alias(f"target_roll_std_{window}"),
    )


def add_zero_streak(series: DataFrame) -> DataFrame:
    """Consecutive zero (or null) target rows up to and including each row."""
    w = well_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.coalesce(F.col("target"), F.lit(0.0)) == 0
    rn = F.row_number().over(w)
    staged = series.withColumn("_rn", rn)
    last_nonzero = F.coalesce(F.max(F.when(~zero, F.col("_rn"))).over(running), F.lit(0))
    return staged.withColumn("streak_ceros", F.when(zero, F.col("_rn") - last_nonzero).otherwise(0).cast("int")).drop("_rn")


def add_age(series: DataFrame) -> DataFrame:
    return series.withColumn("edad_pozo_meses",
                             months_between_calendar(F.col("fecha"), F.col("primera_fecha_pozo")).cast("int"))


def reservoir_category(col: Column) -> Column:
    return F.coalesce(col, F.lit(UNKNOWN_RESERVOIR))


def reservoir_categories(series: DataFrame) -> list[str]:
    """Sorted distinct reservoir categories, as a model's feature list needs them."""
    return sorted(r["c"] for r in series.select(reservoir_category(F.col("tipo_reservorio")).alias("c"))
                  .distinct().collect())


def with_one_hot(rows: DataFrame, series: DataFrame) -> DataFrame:
    """``rows`` with ``res``: map<category, 0/1> over all categories of ``series`` for the row's reservoir type."""
    present = series.agg(F.sort_array(F.collect_set(reservoir_category(F.col("tipo_reservorio")))).alias("_present"))
    own = reservoir_category(F.col("tipo_reservorio"))
    flags = F.transform("_present", lambda c: F.when(c == own, 1).otherwise(0))
    return (rows.crossJoin(F.broadcast(present))  # one row
            .withColumn("res", F.map_from_arrays("_present", flags)).drop("_present"))


def reservoir_one_hot(series: DataFrame) -> DataFrame:
    return with_one_hot(series.select(*WELL_KEY).distinct(), series)


def join_months(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on well and date, a missing depth counting as equal to a missing depth."""
    keys = [*WELL_KEY, "fecha"]
    other = right.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys))
    return left.join(other, same, how).drop(*(f"_other_{k}" for k in keys))


REQUIRED = ["nombre_pozo", "tipo_reservorio", "profundidad", "fecha", "target"]


def feature_set(series: DataFrame) -> DataFrame:
    """Lags, rolling statistics, zero streak, age and reservoir one-hot for every series row."""
    missing = [c for c in REQUIRED if c not in series.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    out = with_one_hot(add_age(add_zero_streak(add_rolling(add_lags(series)))), series)
    return out.select(
        *WELL_KEY, "fecha", "target", "in_window",
        "target_lag_1", "target_lag_3", "target_lag_6", "target_roll_mean_6", "target_roll_std_6",
        "streak_ceros", "edad_pozo_meses", "res",
    )


FEATURE_NUMERIC = ["target_lag_1", "target_lag_3", "target_lag_6", "target_roll_mean_6", "target_roll_std_6"]


def usable_rows(features: DataFrame) -> DataFrame:
    """In-window rows with six months of lag and a rolling mean."""
    return features.where(F.col("in_window") & F.col("target_lag_6").isNotNull()
                          & F.col("target_roll_mean_6").isNotNull())


def modelling_frame(features: DataFrame) -> DataFrame:
    """Training rows with remaining null features set to zero (target kept)."""
    rows = usable_rows(features)
    return rows.select(
        *WELL_KEY, "fecha", "target",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in FEATURE_NUMERIC],
        F.coalesce("edad_pozo_meses", F.lit(0)).alias("edad_pozo_meses"),
        "res",
    )


def latest_rows(df: DataFrame, n: int, order_col: str = "fecha", rank_col: str = "orden") -> DataFrame:
    """The last ``n`` rows of each well by ``order_col``, numbered 1 (latest) to n."""
    w = Window.partitionBy(*WELL_KEY).orderBy(F.col(order_col).desc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def time_series_folds(frame: DataFrame, n_folds: int = 5) -> DataFrame:
    """Expanding time-ordered folds: rows numbered by (fecha, well); the last 5 blocks of n//6 rows are tests."""
    order = [F.col("fecha").asc()] + well_order()
    indexed = global_index(frame.select(*WELL_KEY, "fecha"), order, index_col="idx")
    n = frame.count()
    t = n // (n_folds + 1)
    if t == 0:
        fold = F.lit(None).cast("int")
    else:
        first_test = n - n_folds * t
        fold = F.when(F.col("idx") >= first_test,
                      (F.lit(n_folds) - F.floor((F.lit(n - 1) - F.col("idx")) / t)).cast("int"))
    return indexed.select(*WELL_KEY, "fecha", "idx", fold.alias("fold_prueba"))


def next_month_rows(series: DataFrame) -> DataFrame:
    """Feature row for the month after each well's last report (wells with 3+ rows).

    A missing depth stays missing; ``historia`` holds the targets of the last rows, oldest first.
    """
    last = latest_rows(series, 6, rank_col="_k")

    def v(k: int) -> Column:
        return F.max(F.when(F.col("_k") == k, F.col("target")))

    agg = last.groupBy(*WELL_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("historia_meses_utilizada"),
        F.max("fecha").alias("fecha_ultima_observada"),
        F.min("primera_fecha_pozo").alias("primera_fecha_pozo"),
        v(1).alias("target_lag_1"), v(3).alias("target_lag_3"), v(6).alias("_v6"),
        F.avg("target").alias("target_roll_mean_6"),
        F.stddev_samp("target").alias("target_roll_std_6"),
        F.sort_array(F.collect_list(F.struct("fecha", "target")))["target"].alias("historia"),
    ).where(F.col("historia_meses_utilizada") >= 3)
    next_date = F.trunc(F.add_months(F.col("fecha_ultima_observada"), 1), "month")
    return agg.select(
        *WELL_KEY, "fecha_ultima_observada", next_date.alias("fecha_prediccion"),
        months_between_calendar(next_date, F.col("primera_fecha_pozo")).cast("int").alias("edad_pozo_meses"),
        "target_lag_1", "target_lag_3",
        F.when(F.col("historia_meses_utilizada") == 6, F.col("_v6")).otherwise(0.0).alias("target_lag_6"),
        "target_roll_mean_6",
        F.coalesce("target_roll_std_6", F.lit(0.0)).alias("target_roll_std_6"),
        F.coalesce(F.upper("tipo_reservorio"), F.lit(UNKNOWN_RESERVOIR)).alias("categoria"),
        "historia_meses_utilizada", "historia",
    )


def next_month_features(series: DataFrame) -> DataFrame:
    """``next_month_rows`` as the batch forecast shows them: a missing depth is 0."""
    return next_month_rows(series).withColumn("profundidad", F.coalesce("profundidad", F.lit(0.0))).drop("historia")


def month_number(date: str) -> Column:
    return 12 * F.year(date) + F.month(date)


def missing_report_months(fact: DataFrame) -> DataFrame:
    """Runs of calendar months without a report between each well's first and last one."""
    months = fact.select("nombre_pozo", "tipo_reservorio", F.col("profundidad").cast("double").alias("profundidad"),
                         F.trunc("fecha", "month").alias("reported")).distinct()
    following = F.lead("reported").over(Window.partitionBy(*WELL_KEY).orderBy("reported"))
    gaps = months.withColumn("next", following).withColumn("meses", month_number("next") - month_number("reported") - 1)
    return gaps.where(F.col("meses") > 0).select(
        *WELL_KEY, F.add_months("reported", 1).alias("desde"), F.add_months("next", -1).alias("hasta"),
        F.col("meses").cast("int").alias("meses"))


def well_decline_rate(series: DataFrame) -> DataFrame:
    """Exponential decline of each well: least squares of ln(target) over the months since its first production.

    Months without production don't count; wells need production in three calendar months.
    """
    producing = series.where(F.col("target") > 0).withColumn("_month", month_number("fecha"))
    first = F.min("_month").over(Window.partitionBy(*WELL_KEY))
    level, month = F.ln("target"), F.col("_m").cast("double")
    fits = producing.withColumn("_m", F.col("_month") - first).groupBy(*WELL_KEY).agg(
        F.count(F.lit(1)).alias("n_filas"),
        F.size(F.collect_set("_m")).alias("_months"),  # bounded by the months that the reports cover
        (F.min("target") == F.max("target")).alias("_flat"),
        F.max("target").alias("_level"),
        F.regr_slope(level, month).alias("_slope"),
        F.regr_intercept(level, month).alias("_start"),
        F.regr_r2(level, month).alias("_r2"),
    ).where(F.col("_months") >= 3)
    return fits.select(
        *WELL_KEY, "n_filas",
        F.when(F.col("_flat"), F.col("_level")).otherwise(F.exp("_start")).alias("caudal_inicial"),
        F.when(F.col("_flat"), 0.0).otherwise(1 - F.exp("_slope")).alias("declinacion_mensual"),
        F.when(~F.col("_flat"), F.col("_r2")).alias("r2"))
