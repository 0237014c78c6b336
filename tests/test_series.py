"""Per-well series features against plain Python on small made-up series."""

import datetime as dt
import statistics
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from wellspark.operators import series


def _series(spark, rows):
    return spark.createDataFrame(
        rows, "nombre_pozo string, tipo_reservorio string, profundidad double, fecha date, target double, "
              "primera_fecha_pozo date, in_window boolean")


def _month(i):
    return dt.date(2024 + (i // 12), i % 12 + 1, 1)


def test_lags_one_well(spark):
    rows = [("1", "CONVENCIONAL", 2500.0, _month(i), v, _month(0), True) for i, v in enumerate([10.0, 20.0, 30.0, 40.0])]
    out = series.add_lags(_series(spark, rows)).orderBy("fecha").collect()
    assert out[3]["target_lag_1"] == 30.0 and out[3]["target_lag_3"] == 10.0


def test_lags_do_not_mix_wells(spark):
    rows = [("1", "CONVENCIONAL", 2500.0, _month(0), 10.0, _month(0), True),
            ("1", "CONVENCIONAL", 2500.0, _month(1), 20.0, _month(0), True),
            ("2", "NO CONVENCIONAL", 3200.0, _month(0), 100.0, _month(0), True),
            ("2", "NO CONVENCIONAL", 3200.0, _month(1), 200.0, _month(0), True)]
    out = {(r["nombre_pozo"], r["fecha"]): r for r in series.add_lags(_series(spark, rows)).collect()}
    assert out[("2", _month(1))]["target_lag_1"] == 100.0
    assert out[("2", _month(0))]["target_lag_1"] is None


def test_zero_streak_example(spark):
    rows = [("1", "C", None, _month(i), v, _month(0), True) for i, v in enumerate([5.0, 0.0, 0.0, 3.0, 0.0, 0.0, 0.0])]
    out = series.add_zero_streak(_series(spark, rows)).orderBy("fecha").collect()
    assert [r["streak_ceros"] for r in out] == [0, 1, 2, 0, 1, 2, 3]


def _plain_features(values):
    out = []
    streak = 0
    for i, v in enumerate(values):
        prev = [x for x in values[max(0, i - 6):i] if x is not None]
        mean = statistics.fmean(prev) if len(prev) >= 3 else None
        std = statistics.stdev(prev) if len(prev) >= 3 else None
        streak = streak + 1 if (v is None or v == 0) else 0
        out.append((values[i - 1] if i >= 1 else None, mean, std, streak))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.5, 3.0]), st.floats(0, 100)), min_size=1, max_size=14))
def test_features_match_plain_python(spark, values):
    rows = [("W", "C", None, _month(i), v, _month(0), True) for i, v in enumerate(values)]
    df = series.add_zero_streak(series.add_rolling(series.add_lags(_series(spark, rows))))
    got = df.orderBy("fecha").collect()
    for r, (lag1, mean, std, streak) in zip(got, _plain_features(values)):
        assert r["target_lag_1"] == lag1
        assert r["streak_ceros"] == streak
        if mean is None:
            assert r["target_roll_mean_6"] is None
        else:
            assert abs(r["target_roll_mean_6"] - mean) < 1e-6
            assert abs(r["target_roll_std_6"] - std) < 1e-6


def test_next_month_features_short_history(spark):
    rows = [("A", "convencional", None, _month(i), float(i + 1), _month(0), True) for i in range(4)]
    rows += [("B", "C", 10.0, _month(i), 1.0, _month(0), True) for i in range(2)]
    out = series.next_month_features(_series(spark, rows)).collect()
    assert len(out) == 1
    (r,) = out
    assert r["historia_meses_utilizada"] == 4 and r["target_lag_1"] == 4.0 and r["target_lag_3"] == 2.0
    assert r["target_lag_6"] == 0.0 and r["profundidad"] == 0.0 and r["categoria"] == "CONVENCIONAL"
    assert r["fecha_prediccion"] == _month(4) and r["edad_pozo_meses"] == 4


def test_folds_cover_expanding_blocks(spark):
    rows = [("W%02d" % (i % 5), "C", None, _month(i // 5), 1.0, _month(0), True) for i in range(60)]
    frame = _series(spark, rows)
    out = series.time_series_folds(frame).orderBy("idx").collect()
    assert [r["idx"] for r in out] == list(range(60))
    folds = [r["fold_prueba"] for r in out]
    assert folds[:10] == [None] * 10
    assert folds[10:] == [k for k in range(1, 6) for _ in range(10)]
    assert out[0]["fecha"] == _month(0) and out[0]["nombre_pozo"] == "W00"


def _reports(spark, rows):
    return spark.createDataFrame(rows, "nombre_pozo string, tipo_reservorio string, profundidad decimal(12,2), fecha date")


def test_missing_months_between_reports(spark):
    days = [dt.date(2023, 11, 30), dt.date(2023, 11, 1), dt.date(2024, 2, 15), dt.date(2024, 3, 1), dt.date(2024, 5, 1)]
    rows = [("A", "C", None, d) for d in days] + [("A", "C", Decimal(0), dt.date(2024, 1, 1)), ("B", "C", None, _month(0)), ("B", "C", None, _month(1))]
    got = sorted(tuple(r) for r in series.missing_report_months(_reports(spark, rows)).collect())
    assert got == [("A", "C", None, dt.date(2023, 12, 1), dt.date(2024, 1, 1), 2),
                   ("A", "C", None, dt.date(2024, 4, 1), dt.date(2024, 4, 1), 1)]


def test_decline_rate(spark):
    def well(name, values):
        return [(name, "C", None, _month(i), v, _month(0), True) for i, v in enumerate(values)]

    rows = well("falls", [0.0, 100.0, 90.0, 0.0, 72.9]) + well("flat", [7.0] * 4) + well("short", [5.0, 0.0, 4.0, -1.0])
    got = {r["nombre_pozo"]: r for r in series.well_decline_rate(_series(spark, rows)).collect()}
    assert set(got) == {"falls", "flat"}
    assert abs(got["falls"]["caudal_inicial"] - 100) < 1e-9 and abs(got["falls"]["declinacion_mensual"] - 0.1) < 1e-12
    assert got["falls"]["n_filas"] == 3 and abs(got["falls"]["r2"] - 1) < 1e-12
    assert (got["flat"]["caudal_inicial"], got["flat"]["declinacion_mensual"], got["flat"]["r2"]) == (7.0, 0.0, None)
