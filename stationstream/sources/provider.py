"""HTTP transports for the weather provider and the forecast service.

A transport is a callable built once per task by a factory.  The provider
transport takes a request URL and returns ``(status, body)``; the API key is
appended here, at send time, so it never enters a table, a plan or a log.
The forecast transport takes a JSON payload and returns ``(status, body)``.
Exceptions propagate to the caller, which records them as a null status.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request


class ProviderTransport:
    """GET ``url&appid=<key>`` with a timeout; no retry."""

    def __init__(self, api_key: str, timeout_s: float = 10.0):
        self.api_key = api_key
        self.timeout_s = timeout_s

    def __call__(self, url: str) -> tuple[int, str]:
        sep = "&" if "?" in url else "?"
        full = f"{url}{sep}{urllib.parse.urlencode({'appid': self.api_key})}"
        try:
            with urllib.request.urlopen(full, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


class ForecastTransport:
    """Send a JSON payload to the forecast endpoint; return status and body."""

    def __init__(self, endpoint: str, method: str = "POST", timeout_s: float = 30.0):
        self.endpoint = endpoint
        self.method = method
        self.timeout_s = timeout_s

    def __call__(self, payload: str) -> tuple[int, str]:
        req = urllib.request.Request(
            self.endpoint,
            data=payload.encode("utf-8"),
            method=self.method,
            headers={"Content-Type": "application/json"},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def provider_factory(api_key: str, timeout_s: float = 10.0):
    return lambda: ProviderTransport(api_key, timeout_s)


def forecast_factory(endpoint: str, method: str = "POST", timeout_s: float = 30.0):
    return lambda: ForecastTransport(endpoint, method, timeout_s)


def dumps(obj) -> str:
    return json.dumps(obj, ensure_ascii=False)
