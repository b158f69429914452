"""railcast: Spark jobs that turn landed transit-status and weather JSON into analysis tables.

The Bronze layer holds raw API responses, one row per landed object with its JSON body.
The Silver layer holds flat, typed, date-partitioned Parquet. Everything else (marts,
reports, models and streaming monitors) is built on those two layers with the DataFrame API.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
