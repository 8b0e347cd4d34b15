"""Readers for the raw bike-share exports.

An export is a headerless, comma-separated file (or a Parquet copy of one)
whose columns are bound by position. CSV is read with a fixed all-text schema,
so nothing is inferred and ragged rows still load; Parquet keeps its stored
types (the integer ids), which later parsers accept as well as text.

In CSV, a field with a comma, a quote or a line break stands in double quotes, and
a quote inside it is doubled. An empty field is null; all other text keeps its blanks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_TRIP = ("trip_id", "rideable_type", "start_at", "ended_at", "start_station_id", "end_station_id", "rider_id")
# Column names of each export, in file order.
EXPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "payments": ("payment_id", "date", "amount", "rider_id"),
    "riders": (
        "rider_id",
        "first",
        "last",
        "address",
        "birthday",
        "account_start_date",
        "account_end_date",
        "is_member",
    ),
    "stations": ("station_id", "name", "latitude", "longitude"),
    "trips": _TRIP,
    # The log of trips that were delivered again, with corrections.
    "trip_deliveries": ("record_id", "delivered_on", *_TRIP),
}


def text_schema(table: str) -> StructType:
    """The all-text positional schema of an export."""
    return StructType([StructField(n, StringType(), True) for n in EXPORT_COLUMNS[table]])


def export_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Where `table` lies in a folder of exports: `<dir>/<table>.<fmt>`."""
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_export(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", sep: str = ",", multi_line: bool = True
) -> DataFrame:
    """Read one export, naming its columns by position.

    A CSV file whose texts may hold line breaks can only be read from its beginning,
    by one task, and its rows must end with a line feed. Where no text has any,
    `multi_line=False` lets Spark divide large files among tasks and takes any line end.
    """
    names = EXPORT_COLUMNS[table]
    if fmt == "csv":
        # Left to itself, Spark takes the first line break of a file for its line end, even inside quotes.
        line_end = {"lineSep": "\n"} if multi_line else {}
        return (
            spark.read.schema(text_schema(table))
            .option("header", "false")
            .option("sep", sep)
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .options(multiLine=multi_line, **line_end)
            .csv(path)
        )
    df = spark.read.format(fmt).load(path)
    return df.select(*[df[c].alias(n) for c, n in zip(df.columns, names)])


#: Rows in one CSV file at most, as a file whose texts may hold line breaks is read by one task.
ROWS_PER_CSV_FILE = 250_000


def write_csv_export(rows: DataFrame, path: str, table: str) -> None:
    """Write an export's rows as headerless CSV that `read_export` reads back unchanged, empty text as null.

    A large export becomes many files, which as many tasks can read.
    """
    text = {"escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.select(*EXPORT_COLUMNS[table]).write.options(**text, maxRecordsPerFile=ROWS_PER_CSV_FILE).csv(path)


def stream_export(spark: SparkSession, path: str, table: str, schema: StructType) -> DataFrame:
    """Read an export folder as a stream of delivered Parquet files."""
    df = spark.readStream.schema(schema).parquet(path)
    names = EXPORT_COLUMNS[table]
    return df.select(*[df[c].alias(n) for c, n in zip(df.columns, names)])


@dataclass
class Exports:
    """The exports of one delivery folder, read lazily and once each."""

    spark: SparkSession
    source_dir: str
    fmt: str = "parquet"
    multi_line: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, table: str) -> str:
        return export_path(self.source_dir, table, self.fmt)

    def read(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_export(
                self.spark, self.path(table), table, self.fmt, multi_line=self.multi_line
            )
        return self._cache[table]

    def trips(self) -> DataFrame:
        return self.read("trips")

    def riders(self) -> DataFrame:
        return self.read("riders")

    def payments(self) -> DataFrame:
        return self.read("payments")

    def stations(self) -> DataFrame:
        return self.read("stations")
