"""The raw tables as one unit: loads that can't stay half done, and replacing all tables at once.

* **Loads.** A run writes its files to a folder of its own beside the tables, marks the folder complete and
  then moves the files into the tables, metadata last. A run stopped before the mark has changed nothing. One
  stopped after it is finished by the next load, or by ``finish_loads``, since the files that are still to be
  moved are all there. Either way each row arrives once.
* **Replacements.** Changed tables are written to a new version folder, which counts from the moment it is
  marked complete. Until then, and for queries that already run, the old tables stay as they are. Old
  versions are kept; whoever owns the raw zone may delete them.

``read_raw`` always reads the version that counts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import path_exists, stored
from tarmac.sinks.files import write_raw

#: File names of the raw tables under the raw folder.
HEADER_TABLE = "dds_header.parquet"
DETAIL_TABLE = "dds.parquet"
TRAILER_TABLE = "dds_trailer.parquet"
METADATA_TABLE = "dds_metadata.parquet"
QUARANTINE_TABLE = "dds_quarantine.parquet"
#: In the order in which a run's files are added; metadata comes last.
TABLES = (HEADER_TABLE, TRAILER_TABLE, QUARANTINE_TABLE, DETAIL_TABLE, METADATA_TABLE)

STAGED = "_load-"
VERSION = "_version-"
COMPLETE = "_COMPLETE"


class RawZoneChangedError(RuntimeError):
    """Tables got new files while their replacement was being written."""


def table(raw_dir: str, name: str, part: str = "") -> str:
    return "/".join(filter(None, (raw_dir.rstrip("/"), name, part)))


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _folders(spark: SparkSession, raw_dir: str, prefix: str) -> list[str]:
    """Names of the folders in ``raw_dir`` that start with ``prefix``, in order."""
    fs, root = _file_system(spark, raw_dir), _path(spark, raw_dir)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(name for name in names if name.startswith(prefix))


def mark_complete(spark: SparkSession, folder: str) -> None:
    _file_system(spark, folder).create(_path(spark, f"{folder}/{COMPLETE}")).close()


def current(spark: SparkSession, raw_dir: str) -> str:
    """The folder that holds the raw tables now: the newest complete version, or ``raw_dir`` itself."""
    for name in reversed(_folders(spark, raw_dir, VERSION)):
        if path_exists(spark, f"{raw_dir.rstrip('/')}/{name}/{COMPLETE}"):
            return f"{raw_dir.rstrip('/')}/{name}"
    return raw_dir.rstrip("/")


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table(current(spark, raw_dir), name))


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths, relative to ``folder``, of all data files in it."""
    fs, root = _file_system(spark, folder), _path(spark, folder)
    if not fs.exists(root):
        return []
    start = len(fs.makeQualified(root).toString()) + 1
    found, names = fs.listFiles(root, True), []
    while found.hasNext():
        path = found.next().getPath()
        if not path.getName().startswith(("_", ".")):
            names.append(path.toString()[start:])
    return sorted(names)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, to = _file_system(spark, source), _path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(_path(spark, source), to) and not fs.exists(to):
        raise OSError(f"can't move {source} to {target}")


def finish_loads(spark: SparkSession, raw_dir: str) -> None:
    """Move the files of every completely written load into the tables; names stay, and are unique."""
    raw = current(spark, raw_dir)
    for staged in _folders(spark, raw, STAGED):
        if path_exists(spark, f"{raw}/{staged}/{COMPLETE}"):
            for name in TABLES:
                for file in data_files(spark, f"{raw}/{staged}/{name}"):
                    _move(spark, f"{raw}/{staged}/{name}/{file}", f"{raw}/{name}/{file}")


def replace_tables(spark: SparkSession, raw_dir: str, tables: dict[str, DataFrame]) -> None:
    """Put new contents in place of all raw tables at once.

    Raises ``RawZoneChangedError``, and changes nothing, if a load added files in the meantime.
    """
    raw = current(spark, raw_dir)

    def files() -> list[list[str]]:
        return [data_files(spark, table(raw, name)) for name in TABLES]

    before = files()
    taken = [int(re.sub(r"\D", "", name)) for name in _folders(spark, raw_dir, VERSION)]
    target = f"{raw_dir.rstrip('/')}/{VERSION}{max(taken, default=0) + 1:09d}"
    for name in TABLES:
        write_raw(tables[name], table(target, name), "errorifexists")
    if files() != before:
        raise RawZoneChangedError(raw)
    mark_complete(spark, target)


def completed_loads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The newest completed load of every delivery: SOURCE, GUID, TRANS_ID."""
    newest = F.max_by(F.struct("GUID", "TRANS_ID"), F.struct("DATE_CREATED", "TRANS_ID", "GUID"))
    return read_raw(spark, raw_dir, METADATA_TABLE).groupBy("SOURCE").agg(newest.alias("_load")).select("SOURCE", "_load.*")


def clean(spark: SparkSession, raw_dir: str) -> bool:
    """Keep only the rows of each delivery's newest completed load, in all raw tables.

    Rows of older loads go, and rows whose load never wrote its metadata. Returns whether there were any;
    without them nothing is written.
    """
    finish_loads(spark, raw_dir)
    kept = stored(completed_loads(spark, raw_dir).select("GUID"), "kept-loads")
    tables = {name: read_raw(spark, raw_dir, name) for name in TABLES}
    if all(rows.select("GUID").join(kept, "GUID", "left_anti").isEmpty() for rows in tables.values()):
        return False
    replace_tables(spark, raw_dir, {name: rows.join(kept, "GUID", "left_semi").select(rows.columns)
                                    for name, rows in tables.items()})
    return True
