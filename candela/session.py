"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables (stage sinks, bundles, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage on a cluster. Only a local-mode session without that setting
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_made_here: set[str] = set()


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "candela") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    local-mode session with neither set, creates a temporary folder and
    registers it; on a cluster that is an error, because a machine-local folder
    is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="candela-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path ``<checkpoint root>/candela/<name>/<unique id>`` for one run's outputs.

    Only the path is made up here; the folder appears with Spark's first write
    to it, on whatever storage the checkpoint root names.
    """
    return new_dir_in(f"{checkpoint_root(spark)}/candela/{name}")


def new_dir_in(parent: str) -> str:
    """A path with a unique name under ``parent``, which this process may later remove."""
    path = f"{parent}/{uuid.uuid4().hex}"
    _made_here.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`new_work_dir` or :func:`new_dir_in`, or one inside it, once its data is not needed.

    Paths that this process did not make are refused.
    """
    if not any(path == made or path.startswith(f"{made}/") for made in _made_here):
        raise ValueError(f"not a work folder of this run: {path}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
