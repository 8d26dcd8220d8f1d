"""Session helpers: building a local session and locating shared folders.

Jobs that write tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and only set here when it is unset and the
master is local (tests, laptops).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.salescope.outputDir"


def local_session(
    app_name: str = "salescope",
    cores: str = "*",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE, UTC."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    neither is set and the master is local, a fresh local folder is made and
    registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="salescope-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``spark.salescope.outputDir`` when set, else a ``salescope-tables`` folder
    inside the shared checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/salescope-tables"


def lasting_folder(spark: SparkSession, job_name: str, source: str) -> str:
    """The folder where a job keeps its table and progress for one source location."""
    return f"{output_root(spark)}/{job_name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """A folder no earlier run used, so writes never replace older output."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job_name}/{stamp}-{uuid.uuid4().hex[:8]}"
