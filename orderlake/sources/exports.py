"""Order summary exports delivered as CSV files, each a row of a table of received files."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.shipping import ensure_on_executors

#: Columns that an export may leave out; they are then NULL.
OPTIONAL_COLUMNS = {
    "order_uuid", "discount_code", "customer_notes", "last_order_note", "last_delivery_note", "fulfillment_status",
    "fulfillment_status_reason", "dispatch_status", "dispatch_status_reason", "raw_data",
}
REQUIRED_COLUMNS = [c for c in schemas.ORDER_COLUMNS if c not in OPTIONAL_COLUMNS]


def missing_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns that an export file at ``path`` must have and lacks."""
    held = spark.read.parquet(path).columns
    return [c for c in ("feed_file", "line_no", "received_at", *REQUIRED_COLUMNS) if c not in held]


# A quoted or a plain value, and the comma, line end or end of text after it.
_VALUE = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|((?:[^,\r\n]|\r(?!\n))*))(,|\r?\n|\Z)')


def csv_records(text: str) -> Iterator[tuple[int, list[str | None]]]:
    """(line, values) of every record: an empty value is None, or '' if quoted; blank lines are left out.

    Spark's CSV reader tells neither the line that a record starts on nor how many values it has.
    """
    at, line = 0, 1
    while at < len(text):
        start, values, end = at, [], ","
        while end == ",":
            found = _VALUE.match(text, at)
            quoted, plain, end = found.groups()
            values.append(plain or None if quoted is None else quoted.replace('""', '"'))
            at = found.end()
        if values != [None]:
            yield line, values
        line += text.count("\n", start, at)


def _export_rows(content: str | None) -> Iterator[dict]:
    records = csv_records((content or "").removeprefix("\ufeff"))
    header = next(records, (1, []))[1]
    missing = [c for c in REQUIRED_COLUMNS if c not in header]
    if missing:
        yield {"fault": ", ".join(missing)}
        return
    for line, values in records:
        if len(values) != len(header):
            yield {"line_no": line, "fault": f"{len(values)} fields, not {len(header)}"}
        else:
            yield {"line_no": line} | {c: v for c, v in zip(header, values) if c in schemas.ORDER_COLUMNS}


def read_exports(files: DataFrame) -> DataFrame:
    """The records of ``files`` (file_id, received_at, content) as export rows with a ``fault``.

    ``feed_file`` is the file's id, padded so that text sorts as numbers do.  ``fault`` is
    NULL for a record that can be typed and says what is wrong with the others.  A file
    without content or without a required column gives a single row, whose ``line_no``
    is NULL and whose ``fault`` lists the missing columns.
    """
    ensure_on_executors(files.sparkSession)
    names = ["line_no", *schemas.ORDER_COLUMNS, "fault"]
    types = pa.schema([("feed_file", pa.string()), ("received_at", pa.timestamp("us", "UTC")), ("line_no", pa.int32()),
                       *[(n, pa.string()) for n in names[1:]]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in range(batch.num_rows):
                one = batch.slice(file, 1).to_pylist()[0]
                same = {"feed_file": one["feed_file"], "received_at": one["received_at"]}
                yield pa.RecordBatch.from_pylist([same | row for row in _export_rows(one["content"])], types)

    ddl = "feed_file string, received_at timestamp, line_no int, " + ", ".join(f"{n} string" for n in names[1:])
    return files.select(file_key().alias("feed_file"), "received_at", "content").mapInArrow(read, ddl)


def summarise_exports(files: DataFrame) -> DataFrame:
    """(feed_file, missing_columns, records) of every file: the required columns its header lacks, and its records below the header."""
    ensure_on_executors(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in range(batch.num_rows):
                one = batch.slice(file, 1).to_pylist()[0]
                records = csv_records((one["content"] or "").removeprefix("\ufeff"))
                header = next(records, (1, []))[1]
                row = {"feed_file": one["feed_file"], "missing_columns": sorted(set(REQUIRED_COLUMNS) - set(header)), "records": sum(1 for _ in records)}
                yield pa.RecordBatch.from_pylist([row], pa.schema([("feed_file", pa.string()), ("missing_columns", pa.list_(pa.string())), ("records", pa.int64())]))

    return files.select(file_key().alias("feed_file"), "content").mapInArrow(read, "feed_file string, missing_columns array<string>, records long")


def file_key():
    return F.lpad(F.col("file_id").cast("string"), 19, "0")
