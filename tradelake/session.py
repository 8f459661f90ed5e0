"""Session settings the library relies on, and the shared working folder.

Jobs that write tables (bronze, silver, metrics, logs, dead letters, stream
checkpoints) put them under a run folder inside the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.  On a local master, where every
task shares one machine, a missing setting falls back to a fresh temporary
folder; on a cluster it is an error, because a machine-local folder is not
visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings needed for correct results.
REQUIRED_SETTINGS = {
    # JSON objects with a repeated key keep the last value, as Python's json does.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that help at scale; applied only when the session has none.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_required_settings(spark: SparkSession) -> None:
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(master: str = "local[*]", app_name: str = "tradelake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session for local runs and tests: UTC, no web UI, adaptive execution."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**RECOMMENDED_SETTINGS, **REQUIRED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_required_settings(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on the SparkContext as well.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local master without either gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tradelake-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/tradelake-runs/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)
