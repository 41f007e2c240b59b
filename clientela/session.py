"""Session helpers shared by the jobs.

Jobs that must cut lineage (for example the global ranking, whose range
boundaries are sampled and could change if a lost partition were recomputed)
use a reliable checkpoint in the folder the cluster names in
``spark.checkpoint.dir``.  A session that names none checkpoints into
``_checkpoints`` inside its warehouse directory, the session's shared table
storage; it never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        # The warehouse directory is the session's shared table storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def input_state(spark: SparkSession, folder: str) -> str:
    """A digest of the path, size and modification time of every file in ``folder``; it changes when data lands."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(found)).encode("utf-8")).hexdigest()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    The result keeps the physical partitioning of ``df`` and survives the loss of
    any executor, unlike a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of shuffle partitions configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
