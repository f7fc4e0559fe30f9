"""Session construction and shared scratch space.

Jobs never pick a machine-local folder for intermediate data. Lineage cuts and
streaming checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``; :func:`scratch_root` reads it from the session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "cairn", cores: int = 8, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach; a job
    raises rather than fall back to a folder only one machine can see. Only a
    local-mode session (one machine by definition) without the setting gets a
    new temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile
        root = tempfile.mkdtemp(prefix="cairn-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the scratch root for one run's data."""
    return os.path.join(scratch_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the scratch folder and read it back, for steps that would compute it again each time."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably and return a DataFrame without its lineage.

    Uses ``checkpoint()`` into the shared checkpoint folder, which survives the
    loss of an executor (unlike a local checkpoint).
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
