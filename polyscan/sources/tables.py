"""Table locations, fresh output folders and replace-on-success writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting naming the shared folder where jobs put their outputs.
OUTPUT_DIR_CONF = "polyscan.output.dir"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    When the session names none, the SparkContext's own checkpoint folder
    is used; failing both, a folder under the SQL warehouse is set, since
    that location is shared by every executor as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create their output folders."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/polyscan-output"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def write_replacing(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as Parquet at `path`, replacing what is there only on success.

    The result is computed into a staging folder next to the target. Then the
    old table is renamed, and the staged one takes its name; if that fails,
    the old table gets its name back. It stays beside the new one, as
    `<path>.replaced-<id>`, for its owner to delete. Returns the new table.
    """
    spark, target, run = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    staging, old = f"{target}.staging-{run}", f"{target}.replaced-{run}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(staging)
        replaced = path_exists(spark, target)
        if replaced:
            _rename(spark, target, old)
        try:
            _rename(spark, staging, target)
        except Exception:
            if replaced:
                _rename(spark, old, target)
            raise
    except Exception:
        remove_own(spark, staging)
        raise
    return spark.read.parquet(path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    jvm = spark.sparkContext._jvm
    a, b = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    if not a.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(a, b):
        raise OSError(f"could not rename {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself created in the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


class Scratch:
    """Intermediate tables of one job, in the cluster's shared folder.

    Writing a table cuts the lineage: later steps, and tasks repeated after a
    lost executor, read its files instead of computing it again. A newer
    table of the same name replaces the older one, whose files are deleted
    once the newer one is complete.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` and read it back. What still has to be read from the older table must be in `df`."""
        path = fresh_path(self.spark, name)
        df.write.option("compression", "zstd").parquet(path)
        if name in self.paths:
            remove_own(self.spark, self.paths[name])
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)
