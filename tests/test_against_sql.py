"""Every job with reference SQL returns exactly the rows the SQL states.

Both sides read the same raw tables; rows are compared as multisets with
floating values rounded to six decimals. The odd-rows folder adds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from frostline.plans import aviation, bags, climate, flights, hourly, neighbours, records, text

from .conftest import bag_of_rows, close_rows, duck_views

CASES = {
    "ingest_countries": (climate.ingest_countries, climate.COUNTRIES_SQL),
    "ingest_stations": (climate.ingest_stations, climate.STATIONS_SQL),
    "ingest_inventory": (climate.ingest_inventory, climate.INVENTORY_SQL),
    "ingest_daily_obs": (climate.ingest_daily_obs, climate.DAILY_OBS_SQL),
    "load_climate_archive": (climate.load_climate_archive, climate.LOAD_CLIMATE_ARCHIVE_SQL),
    "ingest_profile": (climate.ingest_profile, climate.INGEST_PROFILE_SQL),
    "write_station_sorted": (climate.write_station_sorted, climate.DAILY_OBS_SQL),
    "upsert_daily_obs": (climate.upsert_daily_obs, climate.UPSERT_DAILY_OBS_SQL),
    "stations_sorted_by_name": (climate.stations_sorted_by_name,
                                climate.STATIONS_SORTED_BY_NAME_SQL),
    "stations_per_country": (climate.stations_per_country, climate.STATIONS_PER_COUNTRY_SQL),
    "station_country_orphans": (climate.station_country_orphans,
                                climate.STATION_COUNTRY_ORPHANS_SQL),
    "stations_missing_files": (climate.stations_missing_files,
                               climate.STATIONS_MISSING_FILES_SQL),
    "duplicate_station_names": (climate.duplicate_station_names,
                                climate.DUPLICATE_STATION_NAMES_SQL),
    "country_element_grid": (climate.country_element_grid, climate.COUNTRY_ELEMENT_GRID_SQL),
    "inventory_coverage_check": (climate.inventory_coverage_check,
                                 climate.INVENTORY_COVERAGE_CHECK_SQL),
    "daily_temperature_series": (climate.daily_temperature_series,
                                 climate.DAILY_TEMPERATURE_SERIES_SQL),
    "yearly_precipitation": (climate.yearly_precipitation, climate.YEARLY_PRECIPITATION_SQL),
    "day_of_year_tmax_smoothed": (climate.day_of_year_tmax_smoothed,
                                  climate.DAY_OF_YEAR_TMAX_SMOOTHED_SQL),
    "yearly_mean_temperatures": (climate.yearly_mean_temperatures,
                                 climate.YEARLY_MEAN_TEMPERATURES_SQL),
    "yearly_tmax_trend": (climate.yearly_tmax_trend, climate.YEARLY_TMAX_TREND_SQL),
    "yearly_tmin_tmax_corr": (climate.yearly_tmin_tmax_corr, climate.YEARLY_TMIN_TMAX_CORR_SQL),
    "monthly_climatology": (climate.monthly_climatology, climate.MONTHLY_CLIMATOLOGY_SQL),
    "daily_tmax_anomaly": (climate.daily_tmax_anomaly, climate.DAILY_TMAX_ANOMALY_SQL),
    "heat_spells": (climate.heat_spells, climate.HEAT_SPELLS_SQL),
    "precip_top_days": (climate.precip_top_days, climate.PRECIP_TOP_DAYS_SQL),
    "tmax_trend_per_station": (climate.tmax_trend_per_station,
                               climate.TMAX_TREND_PER_STATION_SQL),
    "station_gap_report": (records.station_gap_report, records.STATION_GAP_REPORT_SQL),
    "clean_daily_obs": (records.clean_daily_obs, records.CLEAN_DAILY_OBS_SQL),
    "country_temperature_anomalies": (records.country_temperature_anomalies,
                                      records.COUNTRY_TEMPERATURE_ANOMALIES_SQL),
    "fill_missing_tmax": (records.fill_missing_tmax, records.FILL_MISSING_TMAX_SQL),
    "temperature_grid": (neighbours.temperature_grid, neighbours.TEMPERATURE_GRID_SQL),
    "ingest_hourly_obs": (hourly.ingest_hourly_obs, hourly.HOURLY_OBS_SQL),
    "load_hourly_archive": (hourly.load_hourly_archive, hourly.LOAD_HOURLY_ARCHIVE_SQL),
    "hourly_daily_temperature_stats": (hourly.hourly_daily_temperature_stats,
                                       hourly.HOURLY_DAILY_TEMPERATURE_STATS_SQL),
    "first_last_frost": (hourly.first_last_frost, hourly.FIRST_LAST_FROST_SQL),
    "elevation_frost_corr": (hourly.elevation_frost_corr, hourly.ELEVATION_FROST_CORR_SQL),
    "station_duration": (hourly.station_duration, hourly.STATION_DURATION_SQL),
    "nearest_daily_station": (hourly.nearest_daily_station, hourly.NEAREST_DAILY_STATION_SQL),
    "ingest_adsb_messages": (aviation.ingest_adsb_messages, aviation.ADSB_MESSAGES_SQL),
    "distinct_aircraft_per_hour": (aviation.distinct_aircraft_per_hour,
                                   aviation.DISTINCT_AIRCRAFT_PER_HOUR_SQL),
    "distinct_aircraft_per_day": (aviation.distinct_aircraft_per_day,
                                  aviation.DISTINCT_AIRCRAFT_PER_DAY_SQL),
    "top_aircraft_by_messages": (aviation.top_aircraft_by_messages,
                                 aviation.TOP_AIRCRAFT_BY_MESSAGES_SQL),
    "aircraft_flight_sessions": (aviation.aircraft_flight_sessions,
                                 aviation.AIRCRAFT_FLIGHT_SESSIONS_SQL),
    "aircraft_hourly_positions": (aviation.aircraft_hourly_positions,
                                  aviation.AIRCRAFT_HOURLY_POSITIONS_SQL),
    "adsb_quality_report": (aviation.adsb_quality_report, aviation.ADSB_QUALITY_REPORT_SQL),
    "clean_aircraft_positions": (flights.clean_aircraft_positions, flights.CLEAN_AIRCRAFT_POSITIONS_SQL),
    "flight_log": (flights.flight_log, flights.FLIGHT_LOG_SQL),
    "flight_weather": (flights.flight_weather, flights.FLIGHT_WEATHER_SQL),
    "track_length_km": (aviation.track_length_km, aviation.TRACK_LENGTH_KM_SQL),
    "scan_text_lines": (text.scan_text_lines, text.TEXT_LINES_SQL),
    "char_frequency": (text.char_frequency, text.CHAR_FREQUENCY_SQL),
    "total_chars": (text.total_chars, text.TOTAL_CHARS_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "ingest_lexicon": (text.ingest_lexicon, text.LEXICON_SQL),
    "document_vocabulary": (text.document_vocabulary, text.DOCUMENT_VOCABULARY_SQL),
    "detect_language": (text.detect_language, text.DETECT_LANGUAGE_SQL),
    "language_passages": (text.language_passages, text.LANGUAGE_PASSAGES_SQL),
    "documents_per_language": (text.documents_per_language, text.DOCUMENTS_PER_LANGUAGE_SQL),
    "lexicon_candidates": (text.lexicon_candidates, text.LEXICON_CANDIDATES_SQL),
    "word_frequency_by_language": (text.word_frequency_by_language,
                                   text.WORD_FREQUENCY_BY_LANGUAGE_SQL),
    "summary_stats": (bags.summary_stats, bags.SUMMARY_STATS_SQL),
    "count_and_max": (bags.count_and_max, bags.COUNT_AND_MAX_SQL),
    "reciprocal_sum": (bags.reciprocal_sum, bags.RECIPROCAL_SUM_SQL),
    "filter_divisible": (bags.filter_divisible, bags.FILTER_DIVISIBLE_SQL),
    "take_ordered": (bags.take_ordered, bags.TAKE_ORDERED_SQL),
    "distinct_rows": (bags.distinct_rows, bags.DISTINCT_ROWS_SQL),
    "set_intersect": (bags.set_intersect, bags.SET_INTERSECT_SQL),
    "set_union": (bags.set_union, bags.SET_UNION_SQL),
    "set_union_all": (bags.set_union_all, bags.SET_UNION_ALL_SQL),
    "set_difference": (bags.set_difference, bags.SET_DIFFERENCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    got = bag_of_rows(job(spark, data_dir).collect())
    expected = bag_of_rows(duck_views(data_dir).execute(sql).fetchall())
    assert close_rows(got, expected), (name, list((got - expected).items())[:3],
                                       list((expected - got).items())[:3])
