"""Plain-Python models of the producer path, for checking the Spark jobs.

Written independently of the library: rows come from pyarrow, JSON from the
standard library, and every rule is applied record by record.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def as_object(text):
    """The parsed object with the last of repeated keys, or None."""
    if text is None:
        return None
    try:
        doc = json.loads(text, object_pairs_hook=lambda pairs: ("obj", list(dict(pairs).items())),
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return doc if isinstance(doc, tuple) and doc[0] == "obj" else None


def plain(v):
    if isinstance(v, tuple) and v[0] == "obj":
        return {k: plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def flat_pairs(obj, prefix=""):
    """(key, value) pairs of the flatten rule, in document order."""
    out = []
    for k, v in obj[1]:
        key = k if not prefix else prefix + "_" + k
        if isinstance(v, tuple):
            out += flat_pairs(v, key)
        elif isinstance(v, list):
            for item in v:
                out += flat_pairs(item, key) if isinstance(item, tuple) else [(key + "_", plain(item))]
        else:
            out.append((key, v))
    return out


def flatten(obj) -> dict:
    result = {}
    for k, v in flat_pairs(obj):
        result[k] = v
    return result


def chosen_responses(tables_dir: str) -> dict:
    best = {}
    for r in rows(tables_dir, "poll_responses"):
        k = (r["station_id"], r["cycle_epoch"], r["lag_s"])
        if k not in best or (r["fetched_at"], r["request_id"]) > (best[k]["fetched_at"], best[k]["request_id"]):
            best[k] = r
    return best


def succeeded(r) -> bool:
    return r is not None and r["status"] == 200 and as_object(r["body"]) is not None


def envelopes(tables_dir: str) -> dict:
    """(network_id, cycle_epoch) -> (topic, list of reading dicts)."""
    nets = {n["network_id"]: n for n in rows(tables_dir, "networks")}
    stations = rows(tables_dir, "stations")
    chosen = chosen_responses(tables_dir)
    cycles = {(r["network_id"], r["cycle_epoch"]) for r in rows(tables_dir, "poll_responses")}
    out = {}
    for net, cyc in cycles:
        if net not in nets:
            continue
        lags = sorted(set(nets[net]["lags_s"] or []))
        members = sorted((s for s in stations if s["network_id"] == net), key=lambda s: (s["list_pos"], s["station_id"]))
        readings = []
        accepted = True
        for s in members:
            for lag in lags:
                r = chosen.get((s["station_id"], cyc, lag))
                if r is None or r["network_id"] != net or not succeeded(r):
                    accepted = False
                    break
                doc = flatten(as_object(r["body"]))
                doc.pop("region_name", None)
                doc["region_name"] = s["name"]
                readings.append(doc)
            if not accepted:
                break
        if accepted:
            out[(net, cyc)] = (nets[net]["topic"], readings)
    return out


def typed(value, kind: str):
    """A flattened JSON value read as a wire field of ``kind``."""
    if value is None or isinstance(value, bool):
        return None if kind != "string" or value is None else ("true" if value else "false")
    if kind == "int":
        return value if isinstance(value, int) and INT_MIN <= value <= INT_MAX else None
    if kind == "double":
        return float(value) if isinstance(value, (int, float)) else None
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"))


def is_finite(x) -> bool:
    return x is None or not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))
