"""Weather-station feed analytics on Apache Spark.

The package rebuilds a station-polling weather pipeline as Spark jobs:
planning and fetching provider requests, gating complete poll cycles into
JSON envelopes on a topic, parsing envelopes into typed observations,
forecasting per region, upserting predictions, and monitoring the raw feed
for late or missing arrivals.  Every operator is a ``DataFrame -> DataFrame``
function; the ``plans`` package binds them to tables and sinks, and the
``streaming`` package runs the same operators on Structured Streaming.
"""

__version__ = "0.1.0"
