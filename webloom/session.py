"""Session settings and the shared checkpoint folder.

Iterative jobs (Louvain, gradient descent, dense numbering) cut their lineage with reliable
checkpoints.  On a cluster the checkpoint folder is shared storage named by ``spark.checkpoint.dir``;
jobs read it from the session and only fall back to a private folder when it is unset
(local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "webloom") -> SparkSession:
    """A local session with the settings the jobs assume (UTC session zone, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder; only a local session without one gets a private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.split("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="webloom-ckpt-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, placed under the checkpoint folder (shared storage)."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class TableCuts:
    """Cut lineage by writing a frame as a Parquet table under the checkpoint folder and reading it back.

    Iterative jobs (one state per cycle) use this instead of ``Dataset.checkpoint``: a table read
    back carries no trace of the plan that produced it, so planning time stays flat over hundreds
    of cycles, and the files survive executor loss.  Tables that a job superseded can be released;
    only tables made by this object are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = scratch_dir(spark, name)
        self._n = 0
        self._made: set[str] = set()

    def cut(self, df, metrics=None, keep=None):
        """Write ``df`` (only the ``keep`` columns, if given) and read it back.  With ``metrics``
        (named aggregate columns over ``df``), return ``(table, values)``, the values gathered while
        writing (no second pass over the data)."""
        self._n += 1
        path = f"{self.base.rstrip('/')}/t{self._n:05d}"
        observation = None
        if metrics:
            from pyspark.sql import Observation

            observation = Observation(f"cut{self._n}")
            df = df.observe(observation, *metrics)
        if keep:
            df = df.select(*keep)
        df.write.mode("errorifexists").parquet(path)
        self._made.add(path)
        out = self.spark.read.schema(df.schema).parquet(path)  # a known schema saves a job that reads it from the files
        out._cut_path = path
        if observation is None:
            return out
        return out, observation.get

    def release(self, df) -> None:
        """Delete the table behind ``df`` if this object wrote it."""
        path = getattr(df, "_cut_path", None)
        if path is None or path not in self._made:
            return
        self._delete(path)

    def _delete(self, path: str) -> None:
        hpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        fs.delete(hpath, True)
        self._made.discard(path)

    def clear(self) -> None:
        """Delete all tables that this object wrote and has not released."""
        for path in sorted(self._made):
            self._delete(path)
