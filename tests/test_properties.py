"""Property tests: flatten agrees with an independent model on random
documents; pack then parse is lossless; results do not depend on partitioning."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from stationstream.functions.flatten import _unclosed, flat_object
from stationstream.operators import forecast, ingest
from stationstream.schemas import FEED_RECORD
from tests import brute

keys = st.sampled_from(["", "a", "b", "a_b", "data", "temp", "w"])
scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=4))
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(keys, inner, max_size=3)),
    max_leaves=12,
)
documents = st.dictionaries(keys, values, max_size=5)


@settings(max_examples=300, deadline=None)
@given(documents)
def test_flatten_agrees_with_model(doc):
    text = json.dumps(doc)
    assert _unclosed(flat_object(text)) == brute.flatten(brute.as_object(text))


readings = st.lists(
    st.fixed_dictionaries(
        {
            "data_dt": st.one_of(st.none(), st.integers(0, 2**31 - 1)),
            "data_temp": st.one_of(st.none(), st.floats(-60, 60, allow_nan=False)),
            "data_humidity": st.one_of(st.none(), st.integers(0, 100)),
            "region_name": st.one_of(st.none(), st.text(max_size=6)),
        }
    ),
    min_size=1,
    max_size=6,
)


@settings(max_examples=15, deadline=None)
@given(st.lists(readings, min_size=1, max_size=4))
def test_pack_then_parse_is_lossless(spark, envelopes):
    rows = [("t", 0, i, dt.datetime(2026, 3, 2), None, json.dumps(env).encode()) for i, env in enumerate(envelopes)]
    parsed = ingest.parse_envelopes(spark.createDataFrame(rows, FEED_RECORD)).collect()
    got = sorted((r.offset, r.pos, r.data_dt, r.data_temp, r.data_humidity, r.region_name) for r in parsed)
    want = sorted(
        (i, p, e["data_dt"], e["data_temp"], e["data_humidity"], e["region_name"])
        for i, env in enumerate(envelopes)
        for p, e in enumerate(env)
    )
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from stationstream.sources import tables

    obs = ingest.observations_of(tables.feed_messages(spark, sf_small), ["region", "timestamp", "temp"])
    base = sorted(map(tuple, forecast.forecast_temperature(obs).collect()))
    for n in (1, 3, 13):
        again = sorted(map(tuple, forecast.forecast_temperature(obs.repartition(n)).collect()))
        assert [r[:2] for r in again] == [r[:2] for r in base]
        assert all(abs(a[2] - b[2]) <= 1e-9 * max(1.0, abs(b[2])) for a, b in zip(again, base))
