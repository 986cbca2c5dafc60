"""Every job that has a DuckDB statement of its result agrees with it."""

import pytest

from stationstream.plans import consumer, forecasting, monitoring, producer, store
from stationstream.streaming import aggregates, archive
from stationstream.streaming import consumer as stream_consumer
from stationstream.streaming import store as stream_store
from tests.compare import duck_connection, duck_rows, same_rows, spark_rows

PAIRS = {
    "parse_envelopes": (consumer.parse_envelopes, consumer.PARSE_ENVELOPES_SQL),
    "ingest_weather_observations": (consumer.ingest_weather_observations, consumer.INGEST_WEATHER_OBSERVATIONS_SQL),
    "filter_region": (consumer.filter_region, consumer.FILTER_REGION_SQL),
    "export_weather_documents": (consumer.export_weather_documents, consumer.EXPORT_WEATHER_DOCUMENTS_SQL),
    "quarantine_bad_messages": (consumer.quarantine_bad_messages, consumer.QUARANTINE_BAD_MESSAGES_SQL),
    "message_quality_by_topic": (consumer.message_quality_by_topic, consumer.MESSAGE_QUALITY_BY_TOPIC_SQL),
    "duplicate_message_report": (consumer.duplicate_message_report, consumer.DUPLICATE_MESSAGE_REPORT_SQL),
    "late_message_report": (consumer.late_message_report, consumer.LATE_MESSAGE_REPORT_SQL),
    "dedupe_observations": (consumer.dedupe_observations, consumer.DEDUPE_OBSERVATIONS_SQL),
    "temperature_anomalies": (consumer.temperature_anomalies, consumer.TEMPERATURE_ANOMALIES_SQL),
    "project_series": (consumer.project_series, consumer.PROJECT_SERIES_SQL),
    "region_counts": (consumer.region_counts, consumer.REGION_COUNTS_SQL),
    "region_coordinates": (consumer.region_coordinates, consumer.REGION_COORDINATES_SQL),
    "build_forecast_payloads": (consumer.build_forecast_payloads, consumer.BUILD_FORECAST_PAYLOADS_SQL),
    "current_conditions": (consumer.current_conditions, consumer.CURRENT_CONDITIONS_SQL),
    "daily_region_summary": (consumer.daily_region_summary, consumer.DAILY_REGION_SUMMARY_SQL),
    "next_two_hours_forecast": (forecasting.next_two_hours_forecast, forecasting.NEXT_TWO_HOURS_FORECAST_SQL),
    "forecast_per_arrival_hour": (forecasting.forecast_per_arrival_hour, forecasting.FORECAST_PER_ARRIVAL_HOUR_SQL),
    "forecast_backtest": (forecasting.forecast_backtest, forecasting.FORECAST_BACKTEST_SQL),
    "route_forecast_replies": (store.route_forecast_replies, store.ROUTE_FORECAST_REPLIES_SQL),
    "decode_forecast_replies": (store.decode_forecast_replies, store.DECODE_FORECAST_REPLIES_SQL),
    "match_predictions": (store.match_predictions, store.MATCH_PREDICTIONS_SQL),
    "upsert_effects_by_batch": (store.upsert_effects_by_batch, store.UPSERT_EFFECTS_BY_BATCH_SQL),
    "apply_forecast_replies": (store.apply_forecast_replies, store.APPLY_FORECAST_REPLIES_SQL),
    "prediction_conflicts": (store.prediction_conflicts, store.PREDICTION_CONFLICTS_SQL),
    "prediction_accuracy": (store.prediction_accuracy, store.PREDICTION_ACCURACY_SQL),
    "arrival_volume": (monitoring.arrival_volume, monitoring.ARRIVAL_VOLUME_SQL),
    "arrival_gaps": (monitoring.arrival_gaps, monitoring.ARRIVAL_GAPS_SQL),
    "stale_feed_alerts": (monitoring.stale_feed_alerts, monitoring.STALE_FEED_ALERTS_SQL),
    "observed_feed_coverage": (monitoring.observed_feed_coverage, monitoring.OBSERVED_FEED_COVERAGE_SQL),
    "plan_poll_requests": (producer.plan_poll_requests, producer.PLAN_POLL_REQUESTS_SQL),
    "cycle_completeness_report": (producer.cycle_completeness_report, producer.CYCLE_COMPLETENESS_REPORT_SQL),
    "keep_complete_pairs": (producer.keep_complete_pairs, producer.KEEP_COMPLETE_PAIRS_SQL),
    "station_failure_rates": (producer.station_failure_rates, producer.STATION_FAILURE_RATES_SQL),
    "rate_limit_bursts": (producer.rate_limit_bursts, producer.RATE_LIMIT_BURSTS_SQL),
    "validate_station_catalog": (producer.validate_station_catalog, producer.VALIDATE_STATION_CATALOG_SQL),
    "region_name_variants": (producer.region_name_variants, producer.REGION_NAME_VARIANTS_SQL),
    "stream_weather_observations": (
        stream_consumer.stream_weather_observations,
        stream_consumer.STREAM_WEATHER_OBSERVATIONS_SQL,
    ),
    "stream_arrival_volume": (aggregates.stream_arrival_volume, aggregates.STREAM_ARRIVAL_VOLUME_SQL),
    "stream_hourly_region_temperature": (
        aggregates.stream_hourly_region_temperature,
        aggregates.STREAM_HOURLY_REGION_TEMPERATURE_SQL,
    ),
    "stream_prediction_store": (stream_store.stream_prediction_store, stream_store.STREAM_PREDICTION_STORE_SQL),
    "archive_raw_messages": (archive.archive_raw_messages, archive.ARCHIVE_RAW_MESSAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_job_matches_duckdb_statement(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql = PAIRS[name]
    got = spark_rows(job(spark, tables_dir))
    want = duck_rows(duck_connection(tables_dir), sql)
    ok, msg = same_rows(got, want)
    assert ok, msg
