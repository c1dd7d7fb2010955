"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def object_store_conf(endpoint: str, access_key: str, secret_key: str,
                      region: str = "us-east-1", path_style: bool = True,
                      ssl: bool = False) -> dict[str, str]:
    """Settings for an S3-compatible object store reached as ``s3a://`` paths.

    Pass the result as ``extra`` to :func:`build_session`, or set the keys on
    the cluster; tables then live under ``s3a://bucket/...`` roots. Needs the
    Hadoop AWS connector on the classpath.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.endpoint.region": region,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }


def build_session(master: str = "local[*]", app_name: str = "promptmeter",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None,
                  **extra_conf: str) -> SparkSession:
    """A session configured the way the jobs expect to run.

    AQE stays on so Spark can coalesce small shuffle partitions, turn a join
    into a broadcast join once the real size of one side is known, and split
    skewed join partitions. Time is interpreted in UTC.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Checkpoints cut lineage inside jobs; remove them once unreferenced,
        # or a long-running stream fills the checkpoint folder.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    for key, value in extra_conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC for the rest of the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none
    (Spark Connect clients)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession, fallback: int = 8) -> int:
    """Cores Spark schedules tasks on by default."""
    context = spark_context(spark)
    return context.defaultParallelism if context is not None else fallback


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and cut long lineages there, so every executor
    can read what another one wrote. When the setting is absent and Spark runs
    in local mode (tests, a laptop), a fresh local folder is taken and
    registered; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = spark_context(spark)
    if configured:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="promptmeter-")
    context.setCheckpointDir(local)
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run of a job, unique within the shared folder."""
    return f"{shared_dir(spark)}/promptmeter-runs/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of the Parquet table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"
