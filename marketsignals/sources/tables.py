"""Tables written by the jobs, with whole-version replacement.

A table is a folder of immutable versions ``v000001``, ``v000002``, ... plus a
small commit log (JSON rows of version, path, row count and tag). A write puts
the data into a new version folder, reads it back, checks the row count
observed while writing, and only then appends its commit record. Readers take
the newest committed version, so they never see a partial write; a failed or
stopped write leaves an uncommitted folder that no reader uses. One writer per
table is assumed.

CSV exchange follows the same path with options that make the round trip exact
(see :data:`EXACT_CSV_OPTIONS`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from marketsignals.session import work_root

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

#: CSV options under which a header CSV round trip loses nothing: empty strings
#: stay distinct from null, text keeps its spaces, newlines and quotes, times
#: keep microseconds with an offset, and doubles are written in full.
EXACT_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def csv_text(df: DataFrame, written: bool) -> DataFrame:
    """Tell texts that look like the null mark, ``\\N`` after any number of backslashes, from nulls: they are
    written with one backslash more, and lose it when read."""
    pattern, instead = (r"^(\\+N)\z", r"\\$1") if written else (r"^\\(\\+N)\z", "$1")
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, instead) for c in texts})


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system the session uses
    (local disk, HDFS or an object store alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def landed_version(spark: SparkSession, paths: list[str]) -> str:
    """Short name for the present content of landed tables: it changes when a file is
    added, replaced or removed. Only names, sizes and times of files are read."""
    jvm = spark.sparkContext._jvm
    seen = []
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():
            file = files.next()
            seen.append((file.getPath().toUri().getPath(), file.getLen(), file.getModificationTime()))
    return dataset_key(*sorted(seen))


class VersionedTable:
    """One table under ``root/name``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{name}"
        self.log_path = f"{self.path}/_commits"

    def commits(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log_path):
            return None
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.log_path)
        except AnalysisException:
            return None

    def latest_commit(self, tag: str | None = None):
        """The newest commit record (a single small row), optionally for one tag."""
        log = self.commits()
        if log is None:
            return None
        if tag is not None:
            log = log.where(F.col("tag") == tag)
        return log.orderBy(F.col("version").desc()).limit(1).first()

    def read(self, schema: T.StructType | None = None, tag: str | None = None,
             options: dict | None = None) -> DataFrame | None:
        commit = self.latest_commit(tag)
        if commit is None:
            return None
        reader = self.spark.read.format(commit["format"])
        if schema is not None:
            reader = reader.schema(schema)
        if options:
            reader = reader.options(**options)
        found = reader.load(commit["path"])
        return csv_text(found, written=False) if commit["format"] == "csv" else found

    def write(self, df: DataFrame, tag: str = "", fmt: str = "parquet",
              options: dict | None = None, schema: T.StructType | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new complete version and return it read back."""
        last = self.latest_commit()
        version = 1 if last is None else last["version"] + 1
        path = f"{self.path}/v{version:06d}"
        obs = Observation(f"rows_{self.name}_{version}")
        observed = (csv_text(df, written=True) if fmt == "csv" else df).observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("overwrite").format(fmt)
        if options:
            writer = writer.options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        rows = int(obs.get.get("rows", 0))
        reader = self.spark.read.format(fmt).schema(schema or df.schema)
        if options:
            reader = reader.options(**options)
        back = csv_text(reader.load(path), written=False) if fmt == "csv" else reader.load(path)
        found = back.count()
        if found != rows:
            raise RuntimeError(f"{self.name}: wrote {rows} rows but read back {found}")
        record = self.spark.createDataFrame(
            [(version, path, rows, tag, fmt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.log_path)
        return back


def dataset_key(*parts: object) -> str:
    """Short stable name for a data folder and run parameters."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def store_root(spark: SparkSession, data_dir: str, *params: object) -> str:
    """Folder for the tables a job derives from ``data_dir``."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return f"{work_root(spark).rstrip('/')}/{dataset_key(where, *params)}"


def table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    return VersionedTable(spark, root, name)
