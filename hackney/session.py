"""Session settings and the shared storage area the jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Zoneless trip times must never be shifted by a
# session time zone, and adaptive execution sizes shuffles, splits skewed
# partitions and turns joins against small tables into broadcasts using
# runtime statistics. Constraint propagation is off: the quality rules are long
# chains of derived predicates, for which inferring constraints grows the plan
# exponentially, and every filter the jobs need is written out explicitly.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    # A JSON object that repeats a key is valid; the last value holds.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


# A shuffle of trips gets a part for so many landed bytes, so that parts stay small however much has landed.
LANDED_BYTES_PER_PART = 4_000_000

# Adaptive execution joins small parts up to this size. A task that sorts trips needs about six times as
# much memory as it reads, and fewer, larger parts also leave cores idle at the end.
JOINED_PART_BYTES = 16 * 1024 * 1024

# With more than 200 parts, a task that reads files holds the rows that it sends on until all are sorted by
# part, so it reads no more than this.
READ_BYTES_PER_TASK = 32 * 1024 * 1024


def fit_shuffles(spark: SparkSession, landed_bytes: int) -> None:
    """Let tasks read and shuffles deal out the landed files in pieces that fit a task's memory.

    Adaptive execution joins parts that turn out small, but only up to ``JOINED_PART_BYTES``. A larger
    number of parts or smaller sizes set before stay.
    """
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for size, most in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", JOINED_PART_BYTES),
                       ("spark.sql.files.maxPartitionBytes", READ_BYTES_PER_TASK)):
        if in_bytes(spark.conf.get(size)) > most:
            spark.conf.set(size, str(most))
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = landed_bytes // LANDED_BYTES_PER_PART
    if wanted > now:
        spark.conf.set(key, str(wanted))


def build_session(master: str | None = None, app_name: str = "hackney",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    The master and the number of shuffle partitions stay as the cluster has them
    unless they are given.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the SparkContext, which honours ``spark.checkpoint.dir``. Only
    a local-mode session without that setting gets a private temporary
    folder (there, the local disk is the whole cluster); on a cluster the
    setting is required, because a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hackney-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under this application's checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "hackney", *parts])


def warehouse_root(spark: SparkSession) -> str:
    """The folder of tables that later sessions read too.

    Named by ``hackney.warehouse`` in the session, else it lies in the configured checkpoint
    folder. Without either, tables last as long as the application's own folder.
    """
    named = spark.conf.get("hackney.warehouse", None)
    if named:
        return named.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    return f"{shared.rstrip('/')}/hackney-warehouse" if shared else work_dir(spark, "warehouse")


def dataset_tag(data_dir: str) -> str:
    """Short stable name for a source folder, to keep its derived tables apart."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(norm.encode()).hexdigest()[:12]
