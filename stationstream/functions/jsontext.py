"""JSON tests and parses shared by the operators.

All parses use Spark's ``from_json`` in permissive mode: a document that is
not valid JSON yields null; a field whose value does not fit its type is
null while its neighbours survive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstream.schemas import JSON_OPTIONS

# The parser ignores what follows a complete value.  A text is therefore parsed
# as the first element of a list that ends in the text's own hash: only if the
# text is exactly one value is that hash the second and last element.
SEAL = "_seal"


def text_of(value: Column | str) -> Column:
    """Bytes (or text) as a string column, without validation."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_json(text: Column | str, schema: T.DataType) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, schema, JSON_OPTIONS)


def _bound(use: Callable[[Column], Column], **values: Column) -> Column:
    """``use`` of a struct of ``values``, each evaluated once, however often it is used."""
    named = F.struct(*[value.alias(name) for name, value in values.items()])
    return F.get(F.transform(F.array(named), use), F.lit(0))


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _sealed(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(SEAL, T.StringType())])


def parse_objects(text: Column | str, schema: T.StructType) -> Column:
    """Text that is one JSON array of objects and nulls, or one object, as an array of structs; null for any other text.

    The structs have a last field of their own, ``_seal``.
    """
    c = F.col(text) if isinstance(text, str) else text
    bare = c.rlike(r"^\s*\{")
    array = F.when(bare, F.concat(F.lit("["), c, F.lit("]"))).otherwise(c)
    both = parse_json(F.concat(F.lit("["), array, F.lit(f',[{{"{SEAL}":"'), _seal(c), F.lit('"}]]')), T.ArrayType(T.ArrayType(_sealed(schema))))
    # Between the brackets put around an object, a second one would pass too.
    whole = lambda p: (F.size(p["both"]) == 2) & (p["both"][1][0][SEAL] == p["seal"]) & (~p["bare"] | (F.size(p["both"][0]) == 1))
    return _bound(lambda p: F.when(whole(p), p["both"][0]), both=both, seal=_seal(c), bare=bare)


def parse_object(text: Column | str, schema: T.StructType) -> Column:
    """Text that is one JSON object as a struct with a last field ``_seal`` of its own; null for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    both = parse_json(F.concat(F.lit("["), c, F.lit(f',{{"{SEAL}":"'), _seal(c), F.lit('"}]')), T.ArrayType(_sealed(schema)))
    whole = lambda p: (F.size(p["both"]) == 2) & (p["both"][1][SEAL] == p["seal"])
    return _bound(lambda p: F.when(whole(p), p["both"][0]), both=both, seal=_seal(c))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object and nothing else, false otherwise (never null)."""
    c = F.col(text) if isinstance(text, str) else text
    both = parse_json(F.concat(F.lit("["), c, F.lit(',"'), _seal(c), F.lit('"]')), T.ArrayType(T.StringType()))
    whole = _bound(lambda p: (F.size(p["both"]) == 2) & (p["both"][1] == p["seal"]), both=both, seal=_seal(c))
    return F.coalesce(c.rlike(r"^\s*\{") & whole, F.lit(False))


def last_non_null(values: Column) -> Column:
    """The last non-null element of an array column, or null."""
    return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(-1))


def evaluated_once(value: Column) -> Column:
    """A one-row generator yielding ``value``: ``select(..., evaluated_once(e))``.

    A filter on a projected parse result is pushed beneath the projection by
    Catalyst, which then evaluates the parse twice (once in the filter, once
    in the projection).  A filter cannot be pushed beneath a generator that
    produces the column, so binding an expensive parse this way keeps it to
    one evaluation per record.
    """
    return F.explode(F.array(value))
