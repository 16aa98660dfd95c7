"""The six raw logs as Parquet tables, with their fixed schemas.

Every job reads its input through :func:`read_log` so that the schema is
fixed rather than inferred and only the needed columns reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Fixed schemas of the raw logs (column name, Spark SQL type), in file order.
SCHEMAS = {
    "user_behavior": "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts_s BIGINT",
    "access_lines": "seq BIGINT, line STRING",
    "ad_clicks": "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts_s BIGINT",
    "logins": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, ts_s BIGINT",
    "market_events": "seq BIGINT, user_id STRING, behavior STRING, channel STRING, ts_ms BIGINT",
    "log_lines": "file STRING, line_no BIGINT, line STRING",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw log from ``folder`` by its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_source_path(path: str) -> str:
    """A path a file stream can watch, be it a folder or a single file.

    A file stream takes single files only from a pattern, so the last character
    becomes a one-letter class, which also fits a folder of that name.
    """
    return path[:-1] + "[" + path[-1] + "]"


def stream_log(spark: SparkSession, folder: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """Read one raw log as an unbounded stream of Parquet files as they land."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_source_path(table_path(folder, name)))
    )
