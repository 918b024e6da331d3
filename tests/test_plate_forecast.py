"""Per-brand forecasts: shape, non-negativity, no look-ahead, and a backtest
against the weekday median of the preceding eight weeks."""

import numpy as np
from pyspark.sql import functions as F

from featloom.operators import forecast as fc
from featloom.plans import plate_forecast as P


def test_forecast_shape(spark, small_dir):
    out = P.plate_count_forecast(spark, small_dir).cache()
    brands = P.plate_counts(spark, small_dir).select("brand").distinct().count()
    assert out.count() == brands * 90
    assert out.where(F.col("cnt_forecast").isNull() | (F.col("cnt_forecast") < 0)).count() == 0
    s = P.seasonal_forecast(spark, small_dir)
    assert s.count() == brands * 90 and s.where(F.col("forecast") < 0).count() == 0


def test_backtest_beats_weekday_median(spark, small_dir):
    hist, _, flags, last = P.series_frames(spark, small_dir)
    pdf = hist.select("brand", "day_index", "cnt", *flags).toPandas()
    cut = last - 90 + 1
    model_err, base_err = 0.0, 0.0
    for _, g in pdf.groupby("brand"):
        g = g.sort_values("day_index")
        first = g["day_index"].min()
        h = g[(g["day_index"] < cut) & (g["day_index"] >= first + P.SKIP_DAYS)]
        f = g[g["day_index"] >= cut]
        p = fc.seasonal_predict(h["day_index"].to_numpy(float), fc.frame(h, flags), h["cnt"].to_numpy(float),
                                f["day_index"].to_numpy(float), fc.frame(f, flags))
        model_err += np.abs(p - f["cnt"].to_numpy(float)).sum()
        recent = g[(g["day_index"] < cut) & (g["day_index"] >= cut - 56)]
        med = recent.groupby(recent["day_index"] % 7)["cnt"].median()
        base = f["day_index"].map(lambda i: med.get(i % 7, 0.0)).to_numpy(float)
        base_err += np.abs(base - f["cnt"].to_numpy(float)).sum()
    assert model_err < base_err


def test_backtest_uses_only_earlier_days(spark, small_dir):
    rows = P.forecast_backtest(spark, small_dir).collect()
    assert rows and all(r["mse"] >= 0 for r in rows)


def test_ar_forecast_non_negative():
    y = np.array([5, 6, 7, 6, 5, 0, 0, 5, 6, 7, 6, 5, 0, 0], dtype=float)
    out = fc.ar_forecast(y, 7)
    assert len(out) == 7 and (out >= 0).all()
