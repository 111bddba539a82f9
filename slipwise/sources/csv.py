"""Reading the CSV database exports.

The exports are UTF-8, comma-separated files with a header of column names in
any order and case.  A null is an empty field, an empty text is ``""``, and a
field holding a comma, quote or line break is double-quoted with quotes doubled.
Text is kept verbatim, padding included.  Every column is read as text and
cast to its declared type, so digit-only
documents keep their leading zeros and a malformed number fails the read instead
of turning the column into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slipwise.schema import REPORT_EXPORTS, SCHEMAS, SOURCE_NAMES
from slipwise.sources.storage import join_uri, require_paths
from slipwise.sources.tables import Exports, bind_by_name

# Marker for a missing value that never occurs in data: unquoted empty fields
# become it, and it becomes NULL, while a quoted empty field stays "".
_NULL_MARKER = "\u0000"


def read_csv(
    spark: SparkSession,
    uri: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
    infer: bool = False,
) -> DataFrame:
    """Reads one CSV export with a header.

    With ``schema`` the columns bind by header name, case ignored, and are cast
    to the declared types (names become lower case).  Without it the columns
    stay text, or with ``infer=True`` Spark infers their types.  ``multi_line``
    allows quoted line breaks; it makes each file one read task, so large
    exports should come as several files.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("nullValue", _NULL_MARKER)
        .option("mode", "FAILFAST")
        .option("inferSchema", infer and schema is None)
    )
    raw = reader.csv(uri)
    if schema is None:
        return raw.toDF(*[name.lower() for name in raw.columns])
    return bind_by_name(raw, schema, uri)


def has_text(schema: T.StructType) -> bool:
    return any(isinstance(field.dataType, T.StringType) for field in schema)


def export_uri(folder: str, storage_name: str) -> str:
    return join_uri(folder, f"{SOURCE_NAMES[storage_name]}.csv")


def load_csv_exports(spark: SparkSession, folder: str) -> Exports:
    """Loads ``client.csv``, ``ticket.csv``, ``bet.csv`` and ``ticket_bet.csv``.

    Slips and legs, the largest exports, have no text column and so no quoted line
    breaks: many tasks read parts of one file.

    All four must exist; a missing one fails the load, naming it, before
    anything is read.
    """
    uris = {SOURCE_NAMES[name] + ".csv": export_uri(folder, name) for name in REPORT_EXPORTS}
    require_paths(spark, uris)
    frames = {
        name: read_csv(spark, export_uri(folder, name), SCHEMAS[name], multi_line=has_text(SCHEMAS[name]))
        for name in REPORT_EXPORTS
    }
    return Exports(**frames)
