"""Headered CSV output and input of the shop's tables with declared schemas.

Fields holding a comma, a quote or a line break are quoted with inner quotes
doubled; a null is an empty unquoted field and an empty text is written as
an empty quoted field.  Reading back uses the declared schema, multi-line
records and the doubled-quote escape, and maps empty fields to NULL while
tokens such as ``NA`` or ``None`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import ARTICLES_SCHEMA, SCHEMAS, TABLE_ORDER, table_path

CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
               "nullValue": "", "emptyValue": "", "mode": "FAILFAST", "encoding": "UTF-8", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A file is read by one task, so large tables are written as several.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    (df.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).option("header", "true").option("sep", ",")
     .option("quote", '"').option("escape", '"').option("nullValue", "")
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("encoding", "UTF-8").csv(path))


def read_csv(spark: SparkSession, path: str, schema=ARTICLES_SCHEMA) -> DataFrame:
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def load_exports(spark: SparkSession, exports_dir: str, tables_dir: str) -> None:
    """Turn the CSV exports ``articles``, ``customers`` and ``purchases`` into the typed tables of a new folder.

    Each export is a file or folder ``<name>.csv`` whose records end with a
    line feed.  A text may hold line breaks, so a file is read by one task; large exports load faster in
    several files.  A value that doesn't fit its declared type ends the load
    with an error, as does a missing export.
    """
    for name in TABLE_ORDER:
        read_csv(spark, f"{exports_dir.rstrip('/')}/{name}.csv", SCHEMAS[name]).write.mode("errorifexists").parquet(
            table_path(tables_dir, name))
