"""Flattening provider responses into one-level readings.

Three forms:

* ``flat_object`` / ``flatten_json_column``: the exact rule for
  documents of unknown shape.  Keys join with '_' onto a non-empty parent;
  an object is flattened under its key; in a list, object items are
  flattened under the list's key and other items go under the key plus a
  trailing '_'; an inner list stays whole; empty objects and lists vanish;
  nulls stay; when keys collide the later one in document order wins, and of
  a key repeated in one object only the last value counts.  Each object is
  flattened as the JSON parser closes it, from members that are flat by then.
  It runs as Arrow-batched Python on executors, because Spark's VARIANT sorts
  object keys and cannot tell document order.

* ``flatten_response_struct``: the known response schema parsed with
  ``from_json`` and flattened by a generated ``select``; a field under a list
  takes its last non-null value.  It stays in the JVM.

* ``flat_columns``: the same for any schema, by a walk over its fields.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isfinite

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.functions.jsontext import is_json_object, last_non_null, parse_json
from stationstream.schemas import RESPONSE_DATA_FIELDS, RESPONSE_TOP_FIELDS, WEATHER_ITEM


class _Closed(list):
    """A JSON object as its leaves, each a (path, value) pair with the path as a tuple of keys; ``source`` is the object itself."""

    source: dict


def _close(members: list[tuple[str, object]]) -> _Closed:
    """What the parser keeps of an object once it has read its last member."""
    closed = _Closed()
    closed.source = dict(members)  # of a repeated key, the last value
    for key, value in closed.source.items():
        if isinstance(value, _Closed):
            closed += [((key, *path), leaf) for path, leaf in value]
        elif isinstance(value, list):
            listed = [item if isinstance(item, _Closed) else [(None, item)] for item in value]
            closed += [((key + "_",) if path is None else (key, *path), leaf) for item in listed for path, leaf in item]
        else:
            closed.append(((key,), value))
    return closed


def _name(path: tuple[str, ...]) -> str:
    """Keys joined with '_', but not onto an empty beginning."""
    begin = next((i for i, key in enumerate(path) if key), len(path) - 1)
    return "_".join(path[begin:])


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


_PARSER = json.JSONDecoder(object_pairs_hook=_close, parse_constant=_reject_constant)


def flat_object(text: str | None) -> dict | None:
    """The flattened object that ``text`` holds; None if it is anything else."""
    try:
        parsed = _PARSER.decode(text or "")
    except (ValueError, RecursionError):
        return None
    return {_name(path): leaf for path, leaf in parsed} if isinstance(parsed, _Closed) else None


_ENCODE = json.JSONEncoder(ensure_ascii=False).encode


def _dumps(value) -> str:
    if type(value) is int or type(value) is float and isfinite(value):
        return repr(value)  # as the encoder writes it, without setting one up for each number
    return _ENCODE(_unclosed(value))


def _unclosed(value):
    """A value as it was parsed, objects inside kept lists included."""
    if isinstance(value, _Closed):
        value = value.source
    if isinstance(value, dict):
        return {key: _unclosed(inner) for key, inner in value.items()}
    return [_unclosed(inner) for inner in value] if isinstance(value, list) else value


def flattened_pairs(requests: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: (request_id, body) -> (request_id, key, value_json)."""
    for batch in requests:
        ids: list = []
        keys: list = []
        values: list = []
        for rid, body in zip(batch["request_id"], batch["body"]):
            for k, v in (flat_object(body) or {}).items():
                ids.append(rid)
                keys.append(k)
                values.append(_dumps(v))
        if ids:
            yield pd.DataFrame({"request_id": ids, "key": keys, "value_json": values})


FLAT_PAIRS_SCHEMA = "request_id bigint, key string, value_json string"


def flatten_json_column(df: DataFrame, id_col: str = "request_id", body_col: str = "body") -> DataFrame:
    """One row per document and flattened key, the value as JSON text."""
    src = df.select(F.col(id_col).cast("long").alias("request_id"), F.col(body_col).alias("body"))
    return src.mapInPandas(flattened_pairs, FLAT_PAIRS_SCHEMA)


def wide_table(pairs: DataFrame, id_col: str) -> DataFrame:
    """Flattened pairs (id, key, value_json) as one row per id and one column per key.

    A column is a double if every value is a number or null, else text, in
    which strings stand without quotes.  Names that differ only in case get
    the number of their place, since a table's columns must differ otherwise.
    """
    number = F.col("value_json").rlike(r"^(-?[0-9][0-9.eE+-]*|null)$")
    keys = pairs.groupBy("key").agg(F.bool_and(number).alias("numeric")).orderBy("key").collect()
    seen = Counter([id_col.lower()])
    columns = []
    for row in keys:
        value = F.col("values")[row["key"]]
        again = seen[row["key"].lower()]
        seen[row["key"].lower()] += 1
        columns.append((value.cast("double") if row["numeric"] else value).alias(f"{row['key']}_{again + 1}" if again else row["key"]))
    # Each value is brought to its plain text once, before it is looked up by its key.  Only escapes need a JSON parser.
    text = F.col("value_json")
    string = F.when(text.contains("\\"), F.get_json_object(F.concat(F.lit('{"v":'), text, F.lit("}")), "$.v")).otherwise(F.expr("substring(value_json, 2, length(value_json) - 2)"))
    plain = F.when(text.startswith('"'), string).when(text != "null", text)
    rows = pairs.select(id_col, "key", plain.alias("value")).groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("values"))
    return rows.select(id_col, *columns)


@F.pandas_udf(T.StringType())
def reading_json(body: pd.Series, region_name: pd.Series) -> pd.Series:
    """A body flattened into one reading, tagged with its region name.

    The region name replaces any ``region_name`` key the body produced.
    Null when the body is not a JSON object.
    """
    out = []
    for text, name in zip(body, region_name):
        flat = flat_object(text)
        if flat is None:
            out.append(None)
            continue
        flat.pop("region_name", None)
        flat["region_name"] = None if name is None or (isinstance(name, float) and pd.isna(name)) else name
        out.append(_dumps(flat))
    return pd.Series(out, dtype=object)


# --- flatten by schema (JVM side) -------------------------------------------

@dataclass
class _Leaf:
    """A value that flattening reaches: its name, how to get it from the outermost struct, and its type."""

    name: str
    get: Callable[[Column], Column]
    type: T.DataType


def _as_text(leaf: _Leaf) -> Callable[[Column], Column]:
    nested = isinstance(leaf.type, (T.StructType, T.ArrayType, T.MapType))
    return lambda struct: F.to_json(leaf.get(struct)) if nested else leaf.get(struct).cast("string")


def _later_wins(leaves: list[_Leaf]) -> list[_Leaf]:
    """One leaf per name, at its first place: the last one that has a value.  Values of several types become text."""
    by_name: dict[str, list[_Leaf]] = {}
    for leaf in leaves:
        by_name.setdefault(leaf.name, []).append(leaf)

    def joined(name: str, same: list[_Leaf]) -> _Leaf:
        if len(same) == 1:
            return same[0]
        one_type = len({leaf.type.simpleString() for leaf in same}) == 1
        getters = [leaf.get if one_type else _as_text(leaf) for leaf in reversed(same)]
        return _Leaf(name, lambda struct: F.coalesce(*[get(struct) for get in getters]), same[0].type if one_type else T.StringType())

    return [joined(name, same) for name, same in by_name.items()]


def _inside(value: Callable[[Column], Column], get: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda struct: get(value(struct))


def _inside_items(value: Callable[[Column], Column], get: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda struct: last_non_null(F.transform(value(struct), get))


def _leaves(schema: T.StructType, path: tuple[str, ...]) -> list[_Leaf]:
    def under(key: str, kind: T.DataType) -> list[_Leaf]:
        own, value = (*path, key), _field(key)
        if isinstance(kind, T.StructType):
            return [_Leaf(leaf.name, _inside(value, leaf.get), leaf.type) for leaf in _leaves(kind, own)]
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            return [_Leaf(leaf.name, _inside_items(value, leaf.get), leaf.type) for leaf in _leaves(kind.elementType, own)]
        if isinstance(kind, T.ArrayType):
            return [_Leaf(_name((*path, key + "_")), lambda struct: last_non_null(value(struct)), kind.elementType)]
        return [_Leaf(_name(own), value, kind)]

    return _later_wins([leaf for field in schema.fields for leaf in under(field.name, field.dataType)])


def flat_columns(df: DataFrame, column: str) -> list[Column]:
    """The struct ``column`` flattened into columns for one ``select``, by the rule for objects of unknown shape.

    A null says that a value is null or missing, so unlike there a null never
    replaces an earlier value of the same name.
    """
    return [leaf.get(F.col(column)).alias(leaf.name) for leaf in _leaves(df.schema[column].dataType, ())]


_DATA_ITEM_TEXT = T.StructType(
    [T.StructField(n, t) for n, t in RESPONSE_DATA_FIELDS]
    + [T.StructField("weather", T.StringType())]
)
_BODY_TEXT = T.StructType(
    [T.StructField(n, t) for n, t in RESPONSE_TOP_FIELDS] + [T.StructField("data", T.StringType())]
)


def _field(name: str):
    return lambda item: item[name]


def flatten_response_struct(df: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Wire fields of response bodies parsed with the known schema.

    ``data`` and each item's ``weather`` are read first as JSON text and
    parsed again as lists, so that a single object counts as a one-element
    list.  For a field under a list the last non-null value over all items,
    in document order, is taken.  The parses are staged in separate
    projections so each runs once per row.  Returns ``keep`` columns, then
    the wire fields (without ``region_name``) in alphabetical order.
    """
    keep = [] if keep is None else keep
    item_array = T.ArrayType(_DATA_ITEM_TEXT)
    weather_array = T.ArrayType(WEATHER_ITEM)
    top = df.select(
        *keep,
        F.when(is_json_object(F.col(body)), parse_json(F.col(body), _BODY_TEXT)).alias("_top"),
    )
    with_items = top.select(
        *keep,
        *[F.col("_top")[n].alias(n) for n, _ in RESPONSE_TOP_FIELDS],
        F.coalesce(parse_json(F.col("_top")["data"], item_array), F.array().cast(item_array)).alias("_items"),
    )
    with_weather = with_items.select(
        *keep,
        *[n for n, _ in RESPONSE_TOP_FIELDS],
        "_items",
        F.flatten(
            F.transform(
                "_items",
                lambda it: F.coalesce(parse_json(it["weather"], weather_array), F.array().cast(weather_array)),
            )
        ).alias("_weather"),
    )
    cols: dict[str, Column] = {}
    for name, _ in RESPONSE_DATA_FIELDS:
        cols[f"data_{name}"] = last_non_null(F.transform("_items", _field(name)))
    for f in WEATHER_ITEM.fields:
        cols[f"data_weather_{f.name}"] = last_non_null(F.transform("_weather", _field(f.name)))
    for name, _ in RESPONSE_TOP_FIELDS:
        cols[name] = F.col(name)
    return with_weather.select(*keep, *[cols[k].alias(k) for k in sorted(cols)])
