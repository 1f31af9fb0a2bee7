"""Reading the input tables of a folder: ``<folder>/<name>.parquet``.

Tables are read lazily, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LANDING_LINES = "landing_lines"
LANDING_FILES = "landing_files"
LOAD_AUDIT = "load_audit"
MESSAGE_LOG = "message_log"
COMMITTED_OFFSETS = "committed_offsets"
TARGET_OFFSETS = "target_offsets"


#: Columns and types each input table must have; other columns are allowed.
SCHEMAS = {
    LANDING_LINES: "source string, line_number bigint, value string",
    LANDING_FILES: "path string, bytes bigint, modified_at timestamp",
    LOAD_AUDIT: ("GUID string, TRANS_ID string, PROVIDER string, SUBJECT string, SOURCE string, "
                 "DATE_CREATED timestamp, CREATED_BY string, CREATED_BY_SRCE_APPL_ID string, "
                 "CONTENT_FORMAT_VERSION string"),
    MESSAGE_LOG: ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int"),
    COMMITTED_OFFSETS: "topic string, partitions int, offset bigint, ts timestamp",
    TARGET_OFFSETS: "topic string, partitions int, offset bigint, ts timestamp",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table, failing at once when it lacks a required column or type.

    The schema is taken from the files, not imposed on them: an imposed schema would read a
    missing column as NULLs instead of failing.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in SCHEMAS:
        have = {f.name: f.dataType for f in df.schema.fields}
        for f in StructType.fromDDL(SCHEMAS[name]).fields:
            if f.name not in have:
                raise ValueError(f"table {name} has no column {f.name}")
            if have[f.name] != f.dataType:
                raise ValueError(f"column {f.name} of table {name} is {have[f.name].simpleString()}, "
                                 f"expected {f.dataType.simpleString()}")
    return df


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the landing zone: source, line_number, value."""
    return read_table(spark, tables_dir, LANDING_LINES)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the landing zone: path, bytes, modified_at."""
    return read_table(spark, tables_dir, LANDING_FILES)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows of earlier landing loads."""
    return read_table(spark, tables_dir, LOAD_AUDIT)


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log in the schema of Spark's Kafka source."""
    return read_table(spark, tables_dir, MESSAGE_LOG)


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COMMITTED_OFFSETS)


def target_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TARGET_OFFSETS)
