"""Session settings and small planning helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (timestamps in the tables are UTC
# instants) and adaptive execution for runtime re-planning (coalescing small
# shuffle partitions, splitting skewed join partitions, late broadcast).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillbook",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone, AQE)."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder where jobs cut lineage and keep streaming state.

    This is ``spark.checkpoint.dir`` as the cluster names it.  Only a local
    session (a laptop or a test) without one gets a fresh folder, which then
    is its checkpoint folder; on a cluster a machine-local folder would be
    lost with its executor, so the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cluster_settings(input_bytes: int, total_cores: int,
                     partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that size scans and shuffles for a cluster reading ``input_bytes``.

    Scan splits of ``partition_bytes`` keep each task's input bounded.  The
    initial shuffle width aims at ``partition_bytes`` of input per partition,
    between 2 and 8 partitions per core: fewer leaves cores idle, more
    multiplies shuffle blocks (maps x reducers).  Adaptive execution then
    coalesces small partitions and splits skewed ones at runtime.  Pass the
    result as ``extra`` to ``build_session``.
    """
    by_size = -(-input_bytes // partition_bytes)
    width = min(max(2 * total_cores, by_size), 8 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }
