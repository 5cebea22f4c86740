"""CSV export that a spreadsheet user opens, and its exact read-back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from leadloom.sources.shared_files import exists, move

# Rows that common spreadsheet programs can open, header included.
SPREADSHEET_ROWS = 1_048_576

# RFC 4180 style: quotes doubled inside quoted fields, padding kept, null as an
# empty field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


_NULL_MARK = "\u0000"


def plain_number_text(c: Column) -> Column:
    """A double as plain decimal text (``470000000.0``, ``2708885.8``).

    Spark renders doubles of 1e7 and above in scientific notation
    (``4.7E8``); spreadsheets and most CSV tools expect plain digits, so those
    go through an exact decimal cast with trailing zeros trimmed.
    """
    big = (F.abs(c) >= F.lit(1e7)) & (F.abs(c) < F.lit(1e16))
    digits = F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", "")
    digits = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(big, digits).otherwise(c.cast("string"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV to the folder ``path``, replacing the export that is there.

    Doubles are written as plain decimal text. What fits one spreadsheet is one
    file; a larger export has several, each with the header. The new export is
    written beside the old one and takes its place once it is complete. The old
    one stays beside it as ``<path>.replaced-<time>`` until its owner deletes it.
    """
    cols = [
        plain_number_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    path, now = path.rstrip("/"), f"{dt.datetime.now():%Y%m%dT%H%M%S%f}"
    writer = df.select(*cols).hint("rebalance").write.options(**CSV_OPTIONS)
    writer.option("maxRecordsPerFile", SPREADSHEET_ROWS - 1).csv(f"{path}.new-{now}")
    if exists(path):
        move(path, f"{path}.replaced-{now}")
    move(f"{path}.new-{now}", path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV written by :func:`write_csv` back with every column as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    # An unquoted empty field is null and a quoted one ("") is the empty
    # string: the parser yields ``nullValue`` for the former and ``emptyValue``
    # for the latter, so ``nullValue`` is set to a marker no text field holds.
    opts = dict(CSV_OPTIONS, nullValue=_NULL_MARK, emptyValue="", multiLine="true", enforceSchema="false")
    return spark.read.options(**opts).schema(schema).csv(path)
