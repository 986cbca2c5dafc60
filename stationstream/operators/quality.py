"""Feed and catalog validation: bad records, repeats, late records, names.

Record-level checks work on the parsed envelope array directly (its size,
``filter`` and ``array_max``), so they need one parse per record and no
explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.functions.jsontext import evaluated_once
from stationstream.functions.times import seconds_between, utc_day
from stationstream.operators.ingest import parsed_envelope
from stationstream.schemas import RECORD_KEY, WIRE_READING

# Leading or trailing white space, in the Unicode sense.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def quarantine_bad_messages(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Records that yield no readings, with a reason.

    ``null_value`` for a null value, ``empty_array`` for ``[]``, otherwise
    ``unparsable``.  With ``keep_value`` the raw value is kept for the side
    table.
    """
    counted = records.select(
        *RECORD_KEY,
        "arrival_ts",
        "value",
        evaluated_once(F.coalesce(F.size(parsed_envelope("value", ["data_dt"])), F.lit(-1))).alias("_n"),
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_n") == 0, F.lit("empty_array"))
        .otherwise(F.lit("unparsable"))
    )
    return counted.where(F.col("_n") <= 0).select(
        *RECORD_KEY, "arrival_ts", *(["value"] if keep_value else []), reason.alias("reason")
    )


def message_quality_by_topic(records: DataFrame) -> DataFrame:
    """Per topic: records, null values, records without readings, readings,
    and readings lacking a region, a time or a temperature."""
    arr = parsed_envelope("value", ["data_dt", "data_temp", "region_name"])
    per_record = records.select(
        "topic",
        F.col("value").isNull().alias("null_value"),
        arr.alias("a"),
    ).select(
        "topic",
        "null_value",
        F.coalesce(F.size("a"), F.lit(0)).alias("n"),
        F.coalesce(F.size(F.filter("a", lambda r: r["region_name"].isNull())), F.lit(0)).alias("nr"),
        F.coalesce(F.size(F.filter("a", lambda r: r["data_dt"].isNull())), F.lit(0)).alias("nt"),
        F.coalesce(F.size(F.filter("a", lambda r: r["data_temp"].isNull())), F.lit(0)).alias("nm"),
    )
    return per_record.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("null_value").alias("null_values"),
        F.count_if(F.col("n") <= 0).alias("no_readings"),
        F.sum("n").cast("long").alias("readings"),
        F.sum("nr").cast("long").alias("null_region"),
        F.sum("nt").cast("long").alias("null_time"),
        F.sum("nm").cast("long").alias("null_temp"),
    )


def survives(key: Column, value: Column, json_type: Column) -> Column:
    """Whether the wire schema keeps a flattened value: its field exists and takes its type.  The region name is the station's, whatever the provider sends."""
    def fields(kind: type) -> Column:
        return key.isin([f.name for f in WIRE_READING.fields if isinstance(f.dataType, kind) and f.name != "region_name"])

    whole = value.rlike("^-?[0-9]+$") & value.try_cast("int").isNotNull()
    return fields(T.StringType) | (fields(T.DoubleType) & (json_type == "number")) | (fields(T.IntegerType) & whole)


def provider_schema_drift(pairs: DataFrame) -> DataFrame:
    """Every field and JSON type in flattened responses (``fetched_at``, key,
    value_json): how many have it, since when, and how many values the wire
    schema loses."""
    first, value = F.substring("value_json", 1, 1), F.col("value_json")
    json_type = (F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array").when(value == "null", "null")
                 .when(value.isin("true", "false"), "boolean").otherwise("number"))
    typed = pairs.select("key", json_type.alias("json_type"), "value_json", "fetched_at")
    lost = (F.col("json_type") != "null") & ~survives(F.col("key"), value, F.col("json_type"))
    return typed.groupBy("key", "json_type").agg(
        F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count_if(lost).alias("lost"))


def late_message_report(records: DataFrame, max_delay_s: float = 1200.0) -> DataFrame:
    """Records that reached the topic more than ``max_delay_s`` after their
    newest reading was taken."""
    newest = F.array_max(F.transform(parsed_envelope("value", ["data_dt"]), lambda r: r["data_dt"]))
    per_record = records.select(
        *RECORD_KEY, "arrival_ts", evaluated_once(F.timestamp_seconds(newest)).alias("newest_reading")
    ).where(F.col("newest_reading").isNotNull())
    return per_record.select(
        *RECORD_KEY,
        "arrival_ts",
        "newest_reading",
        seconds_between("arrival_ts", "newest_reading").alias("lateness_s"),
    ).where(F.col("lateness_s") > F.lit(float(max_delay_s)))


def duplicate_message_report(records: DataFrame) -> DataFrame:
    """Records whose value repeats an earlier record's exact bytes on the
    same topic (order: arrival_ts, partition, offset).

    Two passes keep the shuffle small.  First every value is reduced to a
    64-bit hash and its length, and (topic, hash, length) groups seen more
    than once become candidates; this is a hash aggregate combined map-side,
    so a value repeated very often costs one partial row per task.  Then only
    candidate records carry their bytes: the earliest record per exact
    (topic, value) is found by aggregation and joined back, so equality is
    decided on the bytes themselves, never on the hash.
    """
    present = records.where(F.col("value").isNotNull())
    hashed = present.select(
        *RECORD_KEY, "arrival_ts", "value", F.xxhash64("value").alias("h"), F.length("value").alias("n")
    )
    candidates = (
        hashed.groupBy("topic", "h", "n").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).drop("c")
    )
    repeated = hashed.join(candidates, ["topic", "h", "n"], "left_semi")
    firsts = repeated.groupBy("topic", "value").agg(
        F.min(F.struct("arrival_ts", "partition", "offset")).alias("first")
    )
    joined = repeated.join(firsts, ["topic", "value"], "inner")
    is_first = (F.col("partition") == F.col("first.partition")) & (F.col("offset") == F.col("first.offset"))
    return joined.where(~is_first).select(
        *RECORD_KEY,
        "arrival_ts",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        seconds_between("arrival_ts", F.col("first.arrival_ts")).alias("delay_s"),
    )


def normalized_name(name_col: str = "name"):
    """Name without outer white space, lower-cased (Unicode default mapping)."""
    return F.lower(F.regexp_replace(F.col(name_col), _OUTER_SPACE, ""))


def region_name_variants(stations: DataFrame) -> DataFrame:
    """Normalized names that have two or more distinct exact spellings."""
    return (
        stations.select(normalized_name("name").alias("normalized"), "name")
        .groupBy("normalized")
        .agg(
            F.array_sort(F.collect_set("name")).alias("variants"),
            F.count(F.lit(1)).alias("stations"),
        )
        .where(F.size("variants") >= 2)
    )


def validate_station_catalog(stations: DataFrame, networks: DataFrame) -> DataFrame:
    """One row per station and broken rule.

    Rules: unknown_network, bad_coordinates, untrimmed_name, duplicate_name
    (same exact name twice in a network) and duplicate_position (same
    list_pos twice in a network).  The catalog is small and bounded by the
    number of stations; counts per (network, name) and (network, position)
    come from window aggregates over it.
    """
    known = networks.select("network_id").distinct().withColumn("_known", F.lit(True))
    by_name = Window.partitionBy("network_id", "name")
    by_pos = Window.partitionBy("network_id", "list_pos")
    flagged = stations.join(known, "network_id", "left").select(
        "station_id",
        "network_id",
        F.array(
            F.when(F.col("_known").isNull(), F.lit("unknown_network")),
            F.when(
                ~(F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
                | F.col("latitude").isNull()
                | F.col("longitude").isNull(),
                F.lit("bad_coordinates"),
            ),
            F.when(F.col("name").rlike(_OUTER_SPACE), F.lit("untrimmed_name")),
            F.when(F.count(F.lit(1)).over(by_name) > 1, F.lit("duplicate_name")),
            F.when(F.count(F.lit(1)).over(by_pos) > 1, F.lit("duplicate_position")),
        ).alias("rules"),
    )
    return flagged.select(
        "station_id", "network_id", F.explode(F.filter("rules", lambda r: r.isNotNull())).alias("rule")
    )


def temperature_anomalies(obs: DataFrame, max_z: float = 4.0) -> DataFrame:
    """Readings whose temperature is more than ``max_z`` standard deviations
    from their region's mean on the same UTC day.

    Statistics are a map-side combined aggregate per (region, day); the join
    back is on (region, day), so a busy region is split by day.  Days whose
    temperatures do not vary are never flagged.
    """
    rows = obs.where(F.col("region").isNotNull() & F.col("timestamp").isNotNull() & F.col("temp").isNotNull())
    rows = rows.withColumn("day", utc_day("timestamp"))
    stats = rows.groupBy("region", "day").agg(
        F.avg("temp").alias("day_mean"), F.stddev_pop("temp").alias("day_std"), F.count(F.lit(1)).alias("day_n")
    )
    z = (F.col("temp") - F.col("day_mean")) / F.col("day_std")
    return (
        rows.join(stats, ["region", "day"], "inner")
        .where(F.col("day_std") > 0)
        .select(*RECORD_KEY, "pos", "region", "timestamp", "temp", "day_mean", "day_std", z.alias("z"))
        .where(F.abs(F.col("z")) > F.lit(float(max_z)))
    )
