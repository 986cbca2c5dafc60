"""Flattening by schema against flattening of the same objects as text."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.functions.flatten import flat_columns, flat_object, flatten_json_column, wide_table
from stationstream.plans import producer

#: Few keys, with joints of their own, so that flat names often collide.
KEYS = ["a", "b", "a_b", "b_", "c", ""]


def random_type(rng, depth=0):
    kind = rng.choice(["long", "string", "struct", "structs", "list", "lists"] if depth < 3 else ["long", "string"])
    if kind in ("struct", "structs"):
        struct = T.StructType([T.StructField(key, random_type(rng, depth + 1)) for key in rng.sample(KEYS, rng.randrange(1, 4))])
        return struct if kind == "struct" else T.ArrayType(struct)
    if kind in ("list", "lists"):
        return T.ArrayType(T.LongType() if kind == "list" else T.ArrayType(T.LongType()))
    return T.LongType() if kind == "long" else T.StringType()


def random_value(rng, kind):
    if isinstance(kind, T.StructType):
        return {field.name: random_value(rng, field.dataType) for field in kind.fields}
    if isinstance(kind, T.ArrayType):
        return [random_value(rng, kind.elementType) for _ in range(rng.randrange(3))]
    return rng.randrange(100) if isinstance(kind, T.LongType) else rng.choice("xyz")


@pytest.mark.parametrize("seed", range(12))
def test_any_schema_flattens_like_its_text(spark, seed):
    rng = random.Random(seed)
    schema = T.StructType([T.StructField(key, random_type(rng)) for key in rng.sample(KEYS, 4)])
    values = [random_value(rng, schema) for _ in range(10)]
    frame = spark.createDataFrame([(n, value) for n, value in enumerate(values)], T.StructType([T.StructField("n", T.LongType()), T.StructField("v", schema)]))
    columns = flat_columns(frame, "v")
    rows = frame.orderBy("n").select(F.to_json(F.struct(*columns)).alias("flat")).collect() if columns else []
    plain = lambda value: value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    for row, value in zip(rows, values):
        got = {key: plain(item) for key, item in json.loads(row.flat).items()}
        assert got == {key: plain(item) for key, item in flat_object(json.dumps(value)).items()}


def test_wide_table_has_every_key(spark):
    bodies = ['{"a":1,"b":"x","list":[1,"two"],"o":{"A":null}}', '{"a":2.5,"b":7,"new":{"deep":[[1,2]]},"A":true}', "not JSON", '{"b":"\\"q\\" \\u00e9"}']
    pairs = flatten_json_column(spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string"))
    rows = {r.request_id: {k: v for k, v in r.asDict().items() if v is not None} for r in wide_table(pairs, "request_id").collect()}
    assert rows == {0: {"request_id": 0, "a_2": 1.0, "b": "x", "list_": "two"},
                    1: {"request_id": 1, "A": "true", "a_2": 2.5, "b": "7", "new_deep_": "[1, 2]"},
                    3: {"request_id": 3, "b": '"q" é'}}
    assert wide_table(pairs.where("false"), "request_id").count() == 0


def test_wide_responses_hold_all_pairs(spark, sf_odd):
    pairs = producer.flatten_response_json(spark, sf_odd).where("value_json <> 'null'")
    wide = producer.flatten_responses_wide(spark, sf_odd)
    assert "data_temp" in wide.columns
    filled = wide.select(*[F.count(F.col(f"`{name}`")).alias(name) for name in wide.columns if name != "request_id"]).first().asDict()
    assert {key: n for key, n in filled.items() if n} == {r.key: r["count"] for r in pairs.groupBy("key").count().collect()}


def test_wide_table_reads_each_value_once_however_many_columns(spark):
    pairs = spark.createDataFrame([(1, key, '"x\\\\y"') for key in "abcdef"], "request_id long, key string, value_json string")
    wide = wide_table(pairs, "request_id")
    assert [tuple(r) for r in wide.collect()] == [(1, *["x\\y"] * 6)]
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("get_json_object") == 1
