"""Replay-safe micro-batch outputs.

* ``write_batch`` stores one micro-batch's rows under ``batch_id=N``; a replay
  of batch N replaces that partition only (dynamic partition overwrite).
* ``KeyedTables`` keeps keyed tables (parent and child) as committed
  versions: batch N reads the newest committed version before N, merges, and
  writes all its tables under ``v=N`` before writing the commit marker.  Both
  tables change together or not at all, and a replay recomputes the same
  version from the same inputs.
* ``JdbcMerge`` pushes the same merged rows into database tables through a
  staging table and one set-based statement per table, in one transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COMMIT_MARKER = "_COMMITTED"


def write_batch(df: DataFrame, out_dir: str, batch_id: int, fmt: str = "parquet", partition_by: list[str] | None = None,
                rows_per_file: int = 0) -> None:
    """Store a micro-batch's rows under ``batch_id=N``, below folders of ``partition_by`` (replays overwrite only N).

    With ``rows_per_file``, no file holds more rows.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", str(rows_per_file))
        .partitionBy(*(partition_by or []), "batch_id")
        .format(fmt)
        .save(out_dir)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, so that jobs can follow it before anything is written there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def read_batches(spark: SparkSession, out_dir: str, schema: str | None = None, base: str | None = None) -> DataFrame:
    """What a job has stored; with ``schema``, no rows if it has stored nothing yet.

    ``base`` is the job's folder, if ``out_dir`` is one partition of it.
    """
    if schema is None:
        return spark.read.parquet(out_dir)
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base or out_dir).parquet(out_dir)


def latest_per_key(rows: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Last emitted row per key of an update-mode changelog."""
    values = [c for c in rows.columns if c not in keys and c != order]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("row"))
    return best.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def start_console(frame: DataFrame, checkpoint: str, mode: str = "update", num_rows: int = 20,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print the rows each micro-batch emits (``append``, ``update`` or ``complete``)."""
    writer = (
        frame.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", str(num_rows))
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Plain append of rows to a database table (at least once under replays)."""
    df.write.mode("append").jdbc(url, table, properties=properties)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none if it doesn't exist."""
    fs, hpath = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


class KeyedTables:
    """Keyed tables kept as committed versions below ``root``.

    ``initial`` gives each table's contents before the first batch.  Versions
    this instance wrote are pruned once ``keep`` newer ones are committed
    (a replayed batch needs only the version before it); versions from other
    runs are never touched.  ``keep=None`` keeps everything.
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, DataFrame], keep: int | None = 3):
        if keep is not None and keep < 2:
            raise ValueError("keep at least 2 versions so a replayed batch finds its predecessor")
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self.keep = keep
        self.written: list[int] = []

    def committed_versions(self) -> list[int]:
        fs, hpath = _fs(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        versions = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), COMMIT_MARKER
            )):
                versions.append(int(name[2:]))
        return sorted(versions)

    def is_committed(self, version: int) -> bool:
        fs, marker = _fs(self.spark, f"{self.root}/v={version}/{COMMIT_MARKER}")
        return bool(fs.exists(marker))

    def read(self, before: int | None = None) -> dict[str, DataFrame]:
        """Tables as of the newest committed version older than ``before``.

        Micro-batch ids are consecutive, so version ``before - 1`` is probed
        first; the folder is listed only when that version is missing.
        """
        if before is not None and before > 0 and self.is_committed(before - 1):
            newest = before - 1
        else:
            versions = [v for v in self.committed_versions() if before is None or v < before]
            if not versions:
                return dict(self.initial)
            newest = versions[-1]
        base = f"{self.root}/v={newest}"
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{base}/{name}") for name, df in self.initial.items()
        }

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write every table of ``version``, then mark it committed."""
        base = f"{self.root}/v={version}"
        fs, marker = _fs(self.spark, f"{base}/{COMMIT_MARKER}")
        if fs.exists(marker):
            fs.delete(marker, False)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        fs.create(marker, True).close()
        if version not in self.written:
            self.written.append(version)
        self._prune(version)

    def _prune(self, newest: int) -> None:
        """Delete versions written by this instance that ``keep`` newer ones supersede."""
        if self.keep is None:
            return
        stale = [v for v in self.written if v <= newest - self.keep]
        for version in stale:
            fs, path = _fs(self.spark, f"{self.root}/v={version}")
            fs.delete(path, True)
            self.written.remove(version)


class JdbcMerge:
    """Newer-wins tables in a database, updated once per micro-batch.

    The batch's merged rows go to a staging table with Spark's JDBC writer;
    one statement per target table then applies them, all in one
    transaction, so a failure rolls back both tables and the batch is
    retried.  ``merge_sql`` maps each target table to its statement (the
    dialect is the database's: ``MERGE`` or ``INSERT ... ON DUPLICATE KEY
    UPDATE``); each statement reads ``{staging}``.
    """

    def __init__(self, url: str, properties: dict[str, str], merge_sql: dict[str, str], staging_prefix: str = "staging_"):
        self.url = url
        self.properties = properties
        self.merge_sql = merge_sql
        self.staging_prefix = staging_prefix

    def apply(self, spark: SparkSession, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            (
                df.write.mode("overwrite")
                .option("truncate", "true")
                .option("createTableColumnTypes", "city VARCHAR(64)")
                .jdbc(self.url, f"{self.staging_prefix}{name}", properties=self.properties)
            )
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for name, sql in self.merge_sql.items():
                stmt.executeUpdate(sql.format(staging=f"{self.staging_prefix}{name}", target=name))
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def read(self, spark: SparkSession, table: str, predicate: str | None = None) -> DataFrame:
        """Filtered scan of a database table; the predicate runs in the database."""
        df = spark.read.jdbc(self.url, table, properties=self.properties)
        return df.where(predicate) if predicate else df

