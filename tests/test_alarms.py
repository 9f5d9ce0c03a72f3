"""Alarm rules on made-up metric points: missing data, strict limits, NaN values."""

from __future__ import annotations

import datetime as dt

from digiscore.config import date_range
from digiscore.operators import alarms

SCHEMA = "namespace string, metric_name string, ts timestamp, value double, unit string, dimensions array<struct<name:string,value:string>>"


def _pt(name, day, value, hour=20, dims=None):
    t = dt.datetime.fromisoformat(f"{day}T{hour:02d}:00:00+00:00")
    return ("retail_scoring", name, t, value, "None", dims if dims is not None else [])


def test_rules(spark):
    pts = spark.createDataFrame(
        [
            _pt("RunCompleted", "2025-01-01", 1.0),
            _pt("PSI_CDI", "2025-01-01", 0.2),
            _pt("Segment_Churn", "2025-01-01", 0.25),
            _pt("RunCompleted", "2025-01-03", 1.0),
            _pt("PSI_CDI", "2025-01-03", 0.3),
            _pt("Segment_Churn", "2025-01-03", float("nan")),
            _pt("Segment_Size", "2025-01-03", 5.0, dims=[("segment", "1")]),
        ],
        SCHEMA,
    )
    series = alarms.metric_series(alarms.undimensioned(pts))
    board = {
        r["dt"]: r
        for r in alarms.alarm_states(alarms.alarm_inputs(series), alarms.day_grid(spark, date_range("2025-01-01", "2025-01-03"))).collect()
    }
    assert (board["2025-01-01"]["missing_run"], board["2025-01-01"]["psi_high"], board["2025-01-01"]["churn_high"]) == (False, False, False)
    assert (board["2025-01-02"]["missing_run"], board["2025-01-02"]["psi_high"], board["2025-01-02"]["churn_high"]) == (True, False, False)
    assert board["2025-01-03"]["psi_high"] and not board["2025-01-03"]["churn_high"]
    seg = alarms.metric_series(pts).where("metric = 'Segment_Size'").first()
    assert seg["segment"] == 1 and seg["dt"] == "2025-01-03"
