"""Readers for the exports as they arrive: one JSON roster document, one CSV.

The roster export is a single JSON document in one of three layouts:

* ``records`` - a (pretty-printed or compact) array of flat objects, one per row
* ``columns`` - an object mapping each column to ``{row index: value}``
* ``lines``   - one object per line (JSON Lines)

Every record is parsed into a ``map<string,string>``, so values are read as
text whatever their JSON type: ``"007"`` keeps its zeros and a password
written as the number ``1234`` reads as ``'1234'``; the map keys also tell
which columns the input has.

The directory export is CSV with a header row.  Columns are bound by header
name, quoted fields keep embedded quotes, commas, newlines and surrounding
spaces, ``NA`` and ``null`` stay text, an empty field is null and a quoted
empty field is the empty string.  A double quote stands only in quoted fields.

One file is read by many tasks, see :mod:`rostersync.sources.split_records`.
Values in JSON are flat: a nested object fails the job.  Every export is parsed
once: its rows are saved as Parquet in a new folder under the shared
work folder, and jobs run on that table.  Roster rows hold initial passwords,
so the work folder should have a retention rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from rostersync.session import work_folder
from rostersync.sources.literal_frames import empty_frame
from rostersync.sources.schemas import (
    ROSTER_ADMINS_COLUMNS,
    ROSTER_USERS_REQUIRED,
    ROSTER_USERS_SCHEMA,
    MissingColumnError,
)
from rostersync.sources.split_records import count_json_quotes, split_records
from rostersync.sources.tables import (
    scan_directory_admins,
    scan_directory_users,
    scan_roster_admins,
    scan_roster_users,
)

# A value that never occurs in real text.  Spark turns a field equal to the
# null marker into null; pointing the marker here leaves a quoted empty field
# as '' while an unquoted empty field still reads as null.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"

# Timestamps in written files: ISO 8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "timestampFormat": TIMESTAMP_FORMAT,
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

ROSTER_COLUMN_NAMES = [f.name for f in ROSTER_USERS_SCHEMA.fields]

# How a document in the column layout begins: its brace, the first column's name and brace.
_COLUMNS_LAYOUT = r'\s*\{\s*"([^"\\]|\\.)*"\s*:\s*\{'
# A text with its quotes, and how a column begins, for the first one with the document's brace.
_JSON_STRING = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_COLUMN_START = r'(?s)^\s*(?:\{\s*)?"([^"\\]*+(?:\\.[^"\\]*+)*+)"\s*:\s*\{'
_EMPTY_COLUMN = r"\{[\s}]*$"


class EmptyExportError(ValueError):
    """An export file has no content, not even an empty list."""

    def __init__(self, path: str):
        super().__init__(f"{path} is empty")


@dataclass(frozen=True)
class JsonTable:
    """A table that is exported as JSON: its columns, those it must have, and its scan."""

    name: str
    columns: list[str]
    required: list[str]
    scan: Callable[[DataFrame], DataFrame]


def detect_json_layout(spark: SparkSession, path: str) -> str:
    """Tell the three roster layouts apart by what stands before and after the first key."""
    # Pieces up to a colon, so that no long line or column is read whole.
    start = spark.read.text(path, lineSep=":").where("_metadata.file_block_start = 0 and trim(value) <> ''").take(3)
    if not start:
        raise EmptyExportError(path)
    head = ":".join(r.value for r in start)
    return "records" if re.match(r"\s*\[", head) else "columns" if re.match(_COLUMNS_LAYOUT, head) else "lines"


def _typed_roster(raw: DataFrame) -> DataFrame:
    """Cast the text columns of a JSON roster to the declared types.

    ``updated_at`` may be ISO text or epoch milliseconds (the usual JSON
    export of a timestamp).
    """
    cols = []
    have = set(raw.columns)
    for name in ROSTER_COLUMN_NAMES:
        if name not in have:
            continue
        c = F.col(f"`{name}`")
        if name == "updated_at":
            c = F.when(
                c.rlike(r"^-?[0-9]+$"), F.timestamp_millis(c.cast("bigint"))
            ).otherwise(c.cast(T.TimestampType()))
        cols.append(c.alias(name))
    return raw.select(*cols)


ROSTER_USERS_JSON = JsonTable(
    "roster_users", ROSTER_COLUMN_NAMES, ROSTER_USERS_REQUIRED, lambda raw: scan_roster_users(_typed_roster(raw))
)
ROSTER_ADMINS_JSON = JsonTable(
    "roster_admins", list(ROSTER_ADMINS_COLUMNS), list(ROSTER_ADMINS_COLUMNS), scan_roster_admins
)


def _no_rows(spark: SparkSession, table: JsonTable) -> DataFrame:
    text = T.StructType([T.StructField(c, T.StringType()) for c in table.columns])
    return table.scan(empty_frame(spark, text))


_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
_FAILFAST = {"mode": "FAILFAST"}


def _imported(rows: DataFrame) -> DataFrame:
    """``rows`` saved as a table of their own, so that the export isn't parsed again."""
    path = work_folder(rows.sparkSession, "imports")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _records_from_maps(spark: SparkSession, records: DataFrame, table: JsonTable) -> DataFrame:
    """Rows from one ``map<string,string>`` per record, after the key check."""
    has = {c: f"__has_{i}" for i, c in enumerate(table.required)}
    rows = _imported(records.select(
        *(F.col("__m")[c].alias(c) for c in table.columns),
        *(F.map_contains_key("__m", c).alias(h) for c, h in has.items())))
    present = rows.select(F.count("*").alias("__n"), *(F.max(h).alias(h) for h in has.values())).first()
    if present["__n"] == 0:
        return _no_rows(spark, table)
    missing = [c for c, h in has.items() if not present[h]]
    if missing:
        raise MissingColumnError(table.name, missing)
    return table.scan(rows.select(*table.columns))


def _read_array_layout(spark: SparkSession, path: str, table: JsonTable) -> DataFrame:
    """Records end at closing braces; the array's own marks stand before or after them."""
    body = F.regexp_replace("record", r"^[\s\[\],]+", "")
    records = (
        split_records(spark, path, "}", count_json_quotes).select(body.alias("body")).where("body <> ''")
        .select(F.from_json(F.concat("body", F.lit("}")), _TEXT_MAP, _FAILFAST).alias("__m"))
    )
    return _records_from_maps(spark, records, table)


def _read_line_layout(spark: SparkSession, path: str, table: JsonTable) -> DataFrame:
    records = (
        spark.read.text(path)
        .filter(F.trim("value") != "")
        .select(F.from_json("value", _TEXT_MAP, _FAILFAST).alias("__m"))
    )
    return _records_from_maps(spark, records, table)


def _column_spans(records: DataFrame) -> DataFrame:
    """Where each column of column documents begins and ends: file, name, first and last place.

    Only records with a brace outside quotes matter, two for each column.  The first has the
    column's name and opens it, the next one closes it.
    """
    bare = F.regexp_replace("record", _JSON_STRING, "")
    opened, closed = (F.length(bare) - F.length(F.replace(bare, F.lit(b), F.lit(""))) for b in "{}")
    order = W.partitionBy("file").orderBy("place")
    marks = (
        records.where(F.col("record").contains("{") | F.col("record").contains("}"))
        .select("file", F.struct("block", "at").alias("place"), opened.alias("opened"), closed.alias("closed"),
                F.regexp_extract("record", _COLUMN_START, 1).alias("name"))
        .where("opened + closed > 0")
        .withColumn("depth", F.sum(F.col("opened") - F.col("closed")).over(order))
        .withColumn("next", F.lead("place").over(order))
    )
    fault = F.when(F.col("depth") + F.col("closed") > 2, " has nested values").when(
        F.col("next").isNull() & (F.col("depth") != 0), " ends inside an object")
    checked = F.when(fault.isNotNull(), F.raise_error(F.concat("file", fault)).cast("string")).otherwise(F.col("name"))
    return marks.select(
        F.col("file").alias("of_file"), checked.alias("name"), F.col("place").alias("first"),
        F.when(F.col("closed") > 0, F.col("place")).otherwise(F.col("next")).alias("last"),
    ).where("name <> ''")


def _read_column_layout(spark: SparkSession, path: str, table: JsonTable) -> DataFrame:
    """Cells end at commas.  Each finds its column by its place, and its row by its key."""
    records = split_records(spark, path, ",", count_json_quotes)
    spans = _imported(_column_spans(records)).where(F.col("name").isin(table.columns))
    present = {r[0] for r in spans.select("name").distinct().collect()}
    missing = [c for c in table.required if c not in present]
    if missing:
        raise MissingColumnError(table.name, missing)
    # The copied table has one small row for each of the table's columns and file.
    number = {c: n for n, c in enumerate(table.columns, 1)}
    spans = spans.withColumn("column", F.array_position(F.array(*map(F.lit, number)), F.col("name")))
    body = F.when(F.col("place") == F.col("first"), F.regexp_replace("record", _COLUMN_START, "")).otherwise(F.col("record"))
    cells = (
        records.where(~F.col("record").rlike(_EMPTY_COLUMN)).select("file", F.struct("block", "at").alias("place"), "record")
        .join(F.broadcast(spans), (F.col("file") == F.col("of_file")) & F.col("place").between(F.col("first"), F.col("last")))
        # Braces that close the column and the document stand after the cell's own and aren't parsed.
        .select("file", "column", F.from_json(F.concat(F.lit("{"), body, F.lit("}")), _TEXT_MAP, _FAILFAST).alias("cell"))
        .select("file", "column", F.map_keys("cell")[0].alias("row"), F.map_values("cell")[0].alias("value"))
    )
    # Dealt out first, cells are sorted once, where their rows are put together.
    rows = cells.repartition("file", "row").groupBy("file", "row").agg(
        *(F.max(F.when(F.col("column") == n, F.col("value"))).alias(c) for c, n in number.items()))
    return table.scan(_imported(rows.select(*table.columns)))


def read_roster_json(
    spark: SparkSession, path: str, layout: str = "auto", table: JsonTable = ROSTER_USERS_JSON
) -> DataFrame:
    """Read a roster JSON document in any of its layouts with the declared schema.

    Fails with :class:`MissingColumnError` naming any missing required column, and
    with :class:`EmptyExportError` if the file has no content.  An empty array gives
    zero rows with the full schema.
    """
    found = detect_json_layout(spark, path)
    layout = found if layout == "auto" else layout
    if layout == "records":
        return _read_array_layout(spark, path, table)
    if layout == "lines":
        return _read_line_layout(spark, path, table)
    if layout == "columns":
        return _read_column_layout(spark, path, table)
    raise ValueError(f"unknown JSON layout {layout!r}")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header as text columns named by the header.

    Each part of an export in several files repeats the header.
    """
    options = {**CSV_READ_OPTIONS, "header": "false"}
    header = spark.read.options(**options).csv(path).first()
    if header is None:
        raise EmptyExportError(path)
    # Lines end with a carriage return too if the header's does.
    line = spark.read.text(path, lineSep="\n").where("_metadata.file_block_start = 0").first()[0]
    record = F.regexp_replace("record", "\r$", "") if line.endswith("\r") else F.col("record")
    fields = ", ".join(f"c{i} string" for i in range(len(header)))
    rows = _imported(split_records(spark, path, "\n").select(record.alias("record")).where("record <> ''").select(
        F.from_csv("record", fields, options).alias("r")).select("r.*"))
    is_header = reduce(Column.__and__, (F.col(f"c{i}").eqNullSafe(v) for i, v in enumerate(header)))
    named = {v: f"c{i}" for i, v in reversed(list(enumerate(header))) if v}
    return rows.where(~is_header).select(*(F.col(c).alias(v) for v, c in named.items()))


def read_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory account export (CSV with header), binding columns by name."""
    return scan_directory_users(_read_csv(spark, path))


def read_role_assignments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a role assignment export (CSV with header), binding columns by name."""
    return scan_directory_admins(_read_csv(spark, path))
