"""Spark session settings and the shared work folder.

Jobs cut lineage and stage their outputs under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared by all executors; a machine-local
temporary folder is used only for a local-mode session that names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickerlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder; a cluster
    session without it is an error, because checkpoints must survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tickerlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark can reach."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(conf).exists(place)


def written(df: DataFrame, name: str, **counts: Column) -> tuple[DataFrame, dict]:
    """Write ``df`` to the shared work folder; give it back as read from there, with ``counts``.

    The counts are aggregates over its rows, taken while they are written. They may not be
    distinct counts. A count over no rows can be missing, and reads as None.
    """
    path, seen = work_dir(df.sparkSession, name), Observation()
    observed = df.observe(seen, *(c.alias(k) for k, c in counts.items())) if counts else df
    observed.write.parquet(path)
    found = seen.get if counts else {}
    return (df.sparkSession.read.schema(df.schema).parquet(path),
            {name: found.get(name) for name in counts})
