"""Typed events from raw log lines, with malformed lines set aside.

``typed_lines`` and ``typed_access_lines`` turn each line into one row that says whether the
line was ``rejected``. They are projections of one scan, in generated code and without
a shuffle, so they work on streams too. :func:`append_new` writes such rows to a
table as lines land; its rejected rows are the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import access_time, field, strict_integer


@dataclass(frozen=True)
class LineFormat:
    """A comma-separated line format: how many fields and what each one is."""

    name: str
    n_fields: int
    columns: list[tuple[str, int, str]] = dc_field(default_factory=list)  # (name, index, type)

    @property
    def numeric(self) -> list[tuple[str, int, str]]:
        return [c for c in self.columns if c[2] != "string"]


# The three landed formats, named by the first segment of the file path.
BEHAVIOR = LineFormat("behavior", 5, [
    ("user_id", 0, "bigint"), ("item_id", 1, "bigint"), ("category_id", 2, "int"),
    ("behavior", 3, "string"), ("ts_s", 4, "bigint")])
ADCLICK = LineFormat("adclick", 5, [
    ("user_id", 0, "bigint"), ("ad_id", 1, "bigint"), ("province", 2, "string"),
    ("city", 3, "string"), ("ts_s", 4, "bigint")])
LOGIN = LineFormat("login", 4, [
    ("user_id", 0, "bigint"), ("ip", 1, "string"), ("event_type", 2, "string"), ("ts_s", 3, "bigint")])
FORMATS = {f.name: f for f in (BEHAVIOR, ADCLICK, LOGIN)}


def format_of(file_col: Column) -> Column:
    """The first path segment of a landed file, which names its format."""
    return F.split(file_col, "/", 2).getItem(0)


def _typed(parts: Column, fmt: LineFormat) -> list[Column]:
    out = []
    for name, i, typ in fmt.columns:
        v = field(parts, i)
        out.append((v if typ == "string" else strict_integer(v, typ)).alias(name))
    return out


def _reason(parts: Column, fmt: LineFormat) -> Column:
    bad_number = F.lit(False)
    for _, i, typ in fmt.numeric:
        bad_number = bad_number | strict_integer(field(parts, i), typ).isNull()
    return (
        F.when(F.size(parts) < fmt.n_fields, F.lit("fields"))
        .when(bad_number, F.lit("number"))
    )


def typed_lines(lines: DataFrame, fmt: LineFormat, keys: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """The fields of each line of one format; a rejected line keeps its text and has a reason instead."""
    parts = F.split(F.col("line"), ",", -1)
    reason = _reason(parts, fmt)
    return lines.select(*keys, *_typed(parts, fmt), F.when(reason.isNotNull(), F.col("line")).alias("line"), reason.alias("reason"),
                        reason.isNotNull().alias("rejected"))


def append_new(rows: DataFrame, root: str) -> DataFrame:
    """Append the rows of a stream that arrived since the last run to the table below ``root``; returns that table.

    The checkpoint beside the table remembers the files that were read and written, so a run
    that was stopped goes on without skipping or repeating a file.
    """
    path = f"{root}/lines"
    (rows.writeStream.format("parquet").partitionBy("rejected").option("path", path).option("checkpointLocation", f"{root}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def accepted(table: DataFrame) -> DataFrame:
    """The parsed rows of a table of typed lines."""
    return table.where("NOT rejected").drop("line", "reason", "rejected")


def quarantined(table: DataFrame) -> DataFrame:
    """The rejected lines of such a table, with what names them."""
    return table.where("rejected").select(*(c for c in ("seq", "file", "line_no", "line", "reason") if c in table.columns))


def landed_of(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Landed lines whose file path starts with the format's segment."""
    return lines.where(F.col("file").startswith(fmt.name + "/"))


def rejected_landed_lines(lines: DataFrame) -> DataFrame:
    """Every landed line no format can parse, with reason format/fields/number."""
    reason = reason_by_format(format_of(F.col("file")), F.split(F.col("line"), ",", -1))
    staged = lines.select("file", "line_no", "line", reason.alias("reason"))
    return staged.where(F.col("reason").isNotNull())


def reason_by_format(fmt_name: Column, parts: Column) -> Column:
    """Why a line of the named format cannot be parsed; null if it can."""
    reason = F.lit("format")
    for fmt in FORMATS.values():
        reason = F.when(fmt_name == fmt.name, _reason(parts, fmt)).otherwise(reason)
    return reason


def field_by_format(fmt_name: Column, parts: Column, name: str) -> Column:
    """The field that the named format calls ``name``; null if it has none."""
    found = [F.when(fmt_name == fmt.name, column) for fmt in FORMATS.values() for column, (n, _, _) in zip(_typed(parts, fmt), fmt.columns, strict=True) if n == name]
    return F.coalesce(*found)


def typed_access_lines(lines: DataFrame) -> DataFrame:
    """The request that each raw access-log line describes; a rejected line keeps its text instead.

    Fields are separated by single spaces (two spaces make an empty field).
    A line parses with at least 7 fields and a real ``d/M/yyyy:H:m:s`` time
    in field 3, read as UTC; field 4 (the zone) and fields after 6 are
    ignored; text fields are kept exactly as written.
    """
    parts = F.split(F.col("line"), " ", -1)
    ts = access_time(field(parts, 3))
    staged = lines.select(
        "seq", "line",
        (F.size(parts) >= 7).alias("_enough"),
        field(parts, 0).alias("ip"), field(parts, 1).alias("user_id"), ts.alias("ts"),
        field(parts, 5).alias("method"), field(parts, 6).alias("url"),
    )
    rejected = ~F.col("_enough") | F.col("ts").isNull()
    return staged.select("seq", "ip", "user_id", "ts", "method", "url", F.when(rejected, F.col("line")).alias("line"), rejected.alias("rejected"))
