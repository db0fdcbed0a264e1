"""daybook: daily product metrics for an app with a news feed and a messenger.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can push filters into the Parquet scans, prune
columns and plan the shuffles.  Sub-packages:

* ``sources``   -- readers for the event logs and control tables, with schema checks
* ``functions`` -- column expressions shared by the operators (windows, ratios, rounding, text)
* ``operators`` -- per-day metrics: feed, messenger, acquisition, audience, quality, growth
* ``plans``     -- report tables, texts, chart series, bundles, publishing and run control
* ``streaming`` -- Structured Streaming versions of the ingest and daily metric jobs
"""

__all__ = ["__version__"]
__version__ = "0.2.0"
