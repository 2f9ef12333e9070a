"""Session helpers: building a session, cutting lineage, bounded broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app: str = "topicloom",
                  shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; timestamps are UTC; the web UI stays off.
    """
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; when the SparkContext has not yet
    picked it up, it is applied. Returns None when no folder is configured.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the stages that reuse it.

    With a shared checkpoint folder the rows are written there as a Parquet
    table and read back: one computation, no recomputation from the raw feeds
    after a lost executor, column pruning for later readers, and true size
    statistics for join planning. Without one, the rows are persisted in
    memory and on disk; every random choice in this package is a seeded hash
    of row keys, so a recomputation after a loss gives the same rows.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if root:
        path = f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def work_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A path for a job's files that no other job uses.

    Under ``base`` when given, else under the shared checkpoint folder
    (``spark.checkpoint.dir``), which every executor can reach. Spark creates
    the folder when it writes there.
    """
    root = base or checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("no output folder: pass one or set spark.checkpoint.dir")
        root = tempfile.mkdtemp(prefix="topicloom-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def model_home(spark: SparkSession) -> str:
    """Folder in which models and parameters outlive a session.

    It is the folder set as ``spark.checkpoint.dir`` itself; Spark gives each
    session a folder of its own below it for checkpoints.
    """
    home = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if home:
        return home
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("no folder for models: pass one or set spark.checkpoint.dir")
    return f"{tempfile.gettempdir()}/topicloom-{spark.sparkContext.applicationId}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in any file system that Spark can reach."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def bounded_broadcast(small: DataFrame, max_rows: int = 2_000_000,
                      what: str = "lookup table") -> DataFrame:
    """Broadcast ``small`` only after checking that it has at most ``max_rows``.

    Above the bound the DataFrame is returned unmarked, so the join falls back
    to a shuffled (sort-merge or hash) join that scales with the data.
    """
    n = small.count()
    if n <= max_rows:
        return F.broadcast(small)
    return small


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, projecting ``columns`` at the scan."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    return df


_SHIPPED: set[str] = set()
_SHIPPING = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Code that runs Python on the executors (pandas UDFs, gradient jobs)
    calls this first. If the executors can already import the package (it is
    installed there), nothing is shipped; otherwise a zip of it is added with
    ``addPyFile``, Spark's standard way to distribute Python modules.
    """
    # Jobs of one session may start side by side.
    with _SHIPPING:
        sc = spark.sparkContext
        key = sc.applicationId
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="topicloom-pyfiles-")
        path = os.path.join(out_dir, "topicloom.zip")
        with zipfile.ZipFile(path, "w") as z:
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(path)
        _SHIPPED.add(key)
