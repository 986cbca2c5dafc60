"""From topic records to typed observations.

A record's value is a UTF-8 JSON array of flat readings.  It is decoded and
parsed in one ``from_json`` call inside one generator, so the parse runs
once per record (splitting parse and explode into two steps makes Catalyst
evaluate the parse several times).  Parsing is permissive: null, ``[]`` and
text that is not exactly one valid JSON value give no rows; a bare object is a one-element array; a null
element is an all-null row; an array holding any other non-object element
gives no rows; a field whose value does not fit its type is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.functions.jsontext import parse_objects, text_of
from stationstream.functions.times import utc_text
from stationstream.schemas import (
    OBSERVATION_COLUMNS,
    OBSERVATION_SOURCES,
    READING_KEY,
    RECORD_KEY,
    WIDE_COLUMNS,
    WIDE_TIMES,
    WIDE_WIRE_READING,
    WIRE_READING,
    reading_schema,
)

# Epoch seconds of the first moment of the year 1 and the last second of 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def decode_messages(records: DataFrame) -> DataFrame:
    """The value bytes as text (``value`` string), metadata dropped."""
    return records.select(text_of("value").alias("value"))


def parsed_envelope(value: Column | str = "value", fields: list[str] | None = None, wire: T.StructType = WIRE_READING) -> Column:
    """The envelope parsed as an array of readings (null when unusable)."""
    return parse_objects(text_of(value), reading_schema(fields, wire))


def explode_readings(
    records: DataFrame,
    keep: list[str] | None = None,
    fields: list[str] | None = None,
    wire: T.StructType = WIRE_READING,
) -> DataFrame:
    """One row per reading: ``keep`` columns, ``pos``, then the wire fields.

    ``fields`` prunes the parse schema to the wire fields a caller needs;
    Catalyst does not prune a JSON schema through the generator by itself.
    """
    keep = list(RECORD_KEY) if keep is None else keep
    schema = reading_schema(fields, wire)
    exploded = records.select(
        *keep, F.posexplode(parsed_envelope("value", fields, wire)).alias("pos", "r")
    )
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("r")[f.name].alias(f.name) for f in schema.fields],
    )


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Every reading of every record with its 23 wire fields."""
    return explode_readings(records, keep=list(RECORD_KEY))


def _observation_column(name: str, source: str, is_time: bool) -> Column:
    c = F.col(source)
    return (F.timestamp_seconds(c) if is_time else c).alias(name)


def project_observations(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename and type wire fields into the 20 observation columns.

    Epoch-second fields become UTC timestamps; data_clouds, data_weather_id
    and timezone_offset are dropped.
    """
    keep = [] if keep is None else keep
    return readings.select(
        *keep, *[_observation_column(n, s, t) for n, s, t in OBSERVATION_SOURCES]
    )


def observations(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observations, one per reading, keyed by topic, partition,
    offset and pos, with the record's arrival time and its columns ``keep``."""
    readings = explode_readings(records, keep=[*RECORD_KEY, "arrival_ts", *keep])
    return project_observations(readings, keep=[*READING_KEY, "arrival_ts", *keep])


def wide_observations(records: DataFrame) -> DataFrame:
    """``observations`` by the second version of the wire schema: with times
    of any size, rain, alerts, and the fields that the first leaves out.

    A time outside the years 1 to 9999 is null.
    """
    readings = explode_readings(records, keep=[*RECORD_KEY, "arrival_ts"], wire=WIDE_WIRE_READING)
    in_range = {name: F.when(F.col(name).between(*EPOCH_RANGE), F.col(name)) for name in WIDE_TIMES}
    added = [F.col(source).alias(name) for name, source in WIDE_COLUMNS.items()]
    own = [_observation_column(n, s, t) for n, s, t in OBSERVATION_SOURCES]
    return readings.withColumns(in_range).select(*READING_KEY, "arrival_ts", *own, *added)


def observation_fields(columns: list[str]) -> list[str]:
    """The wire fields needed to produce the given observation columns."""
    by_name = {n: s for n, s, _ in OBSERVATION_SOURCES}
    return [by_name[c] for c in columns if c in by_name]


def observations_of(
    records: DataFrame, columns: list[str], keep: list[str] | None = None, with_pos: bool = False
) -> DataFrame:
    """Only some observation columns, parsing only the wire fields they need.

    ``keep`` passes record columns through; ``with_pos`` adds the reading's
    place in its envelope.
    """
    keep = [] if keep is None else keep
    readings = explode_readings(records, keep=keep, fields=observation_fields(columns))
    sources = [(n, s, t) for n, s, t in OBSERVATION_SOURCES if n in columns]
    extra = ["pos"] if with_pos else []
    return readings.select(*keep, *extra, *[_observation_column(n, s, t) for n, s, t in sources])


def epoch_to_timestamps(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace epoch-second columns by UTC timestamps."""
    return df.select(
        *[F.timestamp_seconds(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def timestamps_to_strings(obs: DataFrame, cols: tuple[str, ...] = ("sunrise", "sunset", "timestamp")) -> DataFrame:
    """Times as 'yyyy-MM-dd HH:mm:ss' text in UTC, as the weather store keeps them."""
    return obs.select(*[utc_text(c).alias(c) if c in cols else F.col(c) for c in obs.columns])


def weather_documents(obs: DataFrame) -> DataFrame:
    """The 20 observation columns in store order, times as text."""
    return timestamps_to_strings(obs.select(*OBSERVATION_COLUMNS))


def filter_region(obs: DataFrame, region: str) -> DataFrame:
    """Rows whose region equals ``region`` exactly; null never matches."""
    return obs.where(F.col("region") == F.lit(region))


def project_series(obs: DataFrame) -> DataFrame:
    """Observations as forecast series points ``(region, ds, y)``."""
    return obs.select("region", utc_text("timestamp").alias("ds"), F.col("temp").alias("y"))


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """Distinct observations (nulls equal) with their number of copies.

    A hash aggregate with map-side combine, so a heavily repeated reading
    is counted partially in every task before the shuffle.
    """
    return obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


__all__ = [
    "READING_KEY",
    "WIRE_READING",
    "decode_messages",
    "dedupe_observations",
    "epoch_to_timestamps",
    "explode_readings",
    "filter_region",
    "observations",
    "observations_of",
    "parse_envelopes",
    "parsed_envelope",
    "project_observations",
    "project_series",
    "timestamps_to_strings",
    "weather_documents",
]
