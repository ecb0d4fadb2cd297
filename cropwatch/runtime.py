"""Session helpers shared by the jobs: work folders, reporting precision, sessions."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def package_root() -> str:
    """The folder holding the ``cropwatch`` package."""
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def export_package_path() -> None:
    """Let local Python workers import this package (clusters ship it with --py-files)."""
    root = package_root()
    parts = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in parts:
        os.environ["PYTHONPATH"] = os.pathsep.join([root, *parts])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per application.

    In local mode the package is zipped into a fresh folder and added with
    ``addPyFile``, so grouped Python tasks work whatever the caller's working
    directory.  On a cluster the package is shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import zipfile

    root = package_root()
    target = os.path.join(tempfile.mkdtemp(prefix="cropwatch-pkg-"), "cropwatch.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(os.path.join(root, "cropwatch")):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def build_session(app_name: str = "cropwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    export_package_path()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because every executor and a restarted
    driver must see the same folder.  In local mode, where it may be unset, a fresh
    folder is created and registered for this session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="cropwatch-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/cropwatch/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str, per_core: int = 2) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into a fixed number of partitions.

    Used before CPU-heavy grouped Python work whose input is small in bytes: adaptive
    execution would otherwise merge those shuffle partitions by size into a handful
    of tasks.  A repartition with an explicit count is not merged, and a following
    ``groupBy`` on the same keys reuses it.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism * per_core)
    return df.repartition(n, *keys)


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def round_doubles(df: DataFrame, places: int = 6) -> DataFrame:
    """Round every double column for reporting; other columns pass through."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DoubleType):
            cols.append(report_round(F.col(f.name), places).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def report_round(c: Column, places: int = 6) -> Column:
    """Round a double half away from zero, keeping NaN and infinities as they are.

    ``F.round`` goes through decimal text, which takes most of the time of long tables.  Only
    numbers so near to a half that the multiple's own error could tip them need it.
    """
    multiple, scale = c * F.lit(10.0 ** places), F.lit(10.0 ** places)
    whole = F.rint(multiple)
    clear = F.abs(multiple - whole) < F.lit(0.5 - 1e-9) - F.abs(multiple) * F.lit(1e-14)
    return F.when(clear, whole / scale + F.lit(0.0)).otherwise(F.round(c, places))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files in ``folder``, sorted; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(name for name in (f.getPath().getName() for f in found) if name[0] not in "._")


def publish_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see whole or not at all; fails if ``path`` exists."""
    sc = spark.sparkContext
    fs, conf = sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()
    target = fs.Path(path)
    part = fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = part.getFileSystem(conf).create(part)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(fs, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf).rename(
        target.getFileSystem(conf).makeQualified(part), target.getFileSystem(conf).makeQualified(target), options)


def utc_now() -> Column:
    """The present time in UTC, whatever the session's time zone."""
    return F.lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")
