"""Building blocks of the DuckDB statements that state what queries return.

Each statement runs over the feed's tables registered as views under their
own names.  ``READINGS`` re-states the permissive envelope parse with DuckDB
JSON functions: a record is usable when its value is valid JSON and is an
object or an array of objects and nulls; a field keeps its value only when
its JSON type fits the wire type (integers within 32 bits; any number for
doubles; text, or a number's text, for strings).  Times come out as naive
UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

from stationstream.schemas import OBSERVATION_SOURCES, WIRE_FIELDS


def _field(src: str, name: str, typ: T.DataType) -> str:
    path = f"'$.\"{name}\"'"
    jt = f"json_type({src}, {path})"
    text = f"json_extract_string({src}, {path})"
    if isinstance(typ, T.IntegerType):
        return (
            f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST({text} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({text} AS INTEGER) END"
        )
    if isinstance(typ, T.DoubleType):
        return f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST({text} AS DOUBLE) END"
    return (
        f"CASE WHEN {jt} = 'VARCHAR' THEN {text} WHEN {jt} = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract({src}, {path}) AS VARCHAR) END"
    )


def utc_ts(expr: str) -> str:
    """A naive UTC timestamp from a timestamptz expression."""
    return f"timezone('UTC', {expr})"


def epoch_ts(expr: str) -> str:
    """A naive UTC timestamp from epoch seconds."""
    return f"make_timestamp(CAST({expr} AS BIGINT) * 1000000)"


def utc_text(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"


WIRE_SELECT = ",\n    ".join(f"{_field('e', n, t)} AS {n}" for n, t in WIRE_FIELDS)

# Records with their parse: one row per record, ``elems`` null when the
# record gives no readings because it is null or not valid JSON.
RECORDS = f"""
recs AS (
  SELECT topic, "partition", "offset", {utc_ts('arrival_ts')} AS arrival_ts, value,
         try(decode(value)) AS v
  FROM feed_messages
),
docs AS (
  SELECT topic, "partition", "offset", arrival_ts, value, v,
         CASE WHEN v IS NOT NULL AND json_valid(v) THEN
           CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]')
                WHEN json_type(v) = 'OBJECT' THEN [CAST(v AS JSON)] END
         END AS raw_elems
  FROM recs
),
parsed AS (
  SELECT *,
         CASE WHEN raw_elems IS NOT NULL
               AND len(list_filter(raw_elems, lambda x: coalesce(json_type(x), 'NULL') NOT IN ('OBJECT', 'NULL'))) = 0
              THEN raw_elems END AS elems
  FROM docs
)"""

READINGS = (
    RECORDS
    + f""",
exploded AS (
  SELECT topic, "partition", "offset", arrival_ts, elems,
         unnest(generate_series(1, len(elems))) AS i
  FROM parsed WHERE elems IS NOT NULL AND len(elems) > 0
),
readings AS (
  SELECT topic, "partition", "offset", arrival_ts, CAST(i - 1 AS INTEGER) AS pos,
    {WIRE_SELECT.replace("(e,", "(elems[i],")}
  FROM exploded
)"""
)


def _obs_expr(name: str, source: str, is_time: bool) -> str:
    return f"{epoch_ts(source)} AS \"{name}\"" if is_time else f"{source} AS \"{name}\""


OBSERVATION_SELECT = ",\n    ".join(_obs_expr(n, s, t) for n, s, t in OBSERVATION_SOURCES)

OBSERVATIONS = (
    READINGS
    + f""",
observations AS (
  SELECT topic, "partition", "offset", pos, arrival_ts,
    {OBSERVATION_SELECT}
  FROM readings
)"""
)

OBSERVATION_COLUMN_LIST = ", ".join(f'"{n}"' for n, _, _ in OBSERVATION_SOURCES)


def with_(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
