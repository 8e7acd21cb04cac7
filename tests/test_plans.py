"""Plan shape: analytics stay in the JVM and never pair every row with every
other row. Only the exact product and the heavy-hitter summary run Python
inside tasks; no plan contains a cartesian product or a nested-loop join."""

from __future__ import annotations

import os

import pytest

from frostline.plans import aviation, bags, climate, flights, hourly, text

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_ALLOWED = {"exact_product", "approx_top_words"}

JOBS = {
    "daily_temperature_series": climate.daily_temperature_series,
    "yearly_tmin_tmax_corr": climate.yearly_tmin_tmax_corr,
    "heat_spells": climate.heat_spells,
    "stations_per_country": climate.stations_per_country,
    "country_element_grid": climate.country_element_grid,
    "inventory_coverage_check": climate.inventory_coverage_check,
    "yearly_frost_days": hourly.yearly_frost_days,
    "elevation_frost_corr": hourly.elevation_frost_corr,
    "frost_days_regression": hourly.frost_days_regression,
    "distinct_aircraft_per_hour": aviation.distinct_aircraft_per_hour,
    "aircraft_flight_sessions": aviation.aircraft_flight_sessions,
    "adsb_quality_report": aviation.adsb_quality_report,
    "track_length_km": aviation.track_length_km,
    "word_frequency_by_language": text.word_frequency_by_language,
    "documents_per_language": text.documents_per_language,
    "approx_top_words": text.approx_top_words,
    "set_difference": bags.set_difference,
    "sample_fixed_size": bags.sample_fixed_size,
    "exact_product": bags.exact_product,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.01")))
    for node in PAIR_NODES:
        assert node not in plan, (name, node)
    if name not in PYTHON_ALLOWED:
        for node in PYTHON_NODES:
            assert node not in plan, (name, node)


def test_windows_have_partition_keys(spark, data_root):
    plan = _plan(climate.yearly_tmax_trend(spark, os.path.join(data_root, "sf0.01")))
    assert "Window" in plan
    windows = [line for line in plan.splitlines() if line.lstrip(" +-:").startswith("Window ")]
    assert windows and all("[station_name" in line for line in windows)


def test_position_reports_are_not_copied_for_every_station_near(spark, data_root):
    """Reports keep all their rows in outer joins; none of these may run over stations."""
    plan = flights.flight_weather(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 1 and "hour_slot" in joins[0] and "station_id" not in joins[0]


def test_upserted_observations_are_dealt_out_before_they_are_sorted(spark, data_root, tmp_path, monkeypatch):
    """The task that reads a file must not sort all observations unfolded from it."""
    plans = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a, **k: plans.append(_plan(df)) or checkpoint(df, *a, **k))
    climate.upsert_daily_obs(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    reading = plans[0][plans[0].rindex("Exchange hashpartitioning"):]
    assert "Aggregate" in plans[0] and "Aggregate" not in reading and "Sort" not in reading
