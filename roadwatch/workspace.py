"""Shared folders for intermediate tables, stream checkpoints and run outputs.

Jobs that must cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them. On a cluster a session without the
setting is an error. Only a ``local`` master, whose one machine is the whole
cluster, gets a fresh scratch folder when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="roadwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "intermediate tables and stream checkpoints"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/roadwatch/{purpose}-{uuid.uuid4().hex[:12]}"


def landed(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it from there.

    Later steps start from the written table, so what was worked out or drawn at
    random stays the same for all of them, also when an executor is lost.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``new_run_folder`` handed out earlier in this run."""
    marker = f"{shared_root(spark)}/roadwatch/"
    if not folder.startswith(marker):
        raise ValueError(f"refusing to remove {folder}: not a run folder of this package")
    path, fs = hadoop_path(spark, folder)
    fs.delete(path, True)


def hadoop_path(spark: SparkSession, path: str):
    """A path of any store that Spark reads, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def look_up_files_together(spark: SparkSession) -> None:
    """Let each task that looks up a read's files take many; by default every file is a task of its own."""
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(tasks, None) is None:
        spark.conf.set(tasks, str(spark.sparkContext.defaultParallelism))


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def rename_over(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` onto ``dst``, replacing a file there in one step."""
    fs_pkg = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = fs_pkg.Path(dst)
    context = fs_pkg.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(fs_pkg, "Options$Rename"), 1)
    options[0] = getattr(fs_pkg, "Options$Rename").OVERWRITE
    context.rename(fs_pkg.Path(src), target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file; None if there is none."""
    found, fs = hadoop_path(spark, path)
    if not fs.exists(found):
        return None
    stream = fs.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Give a small file new content in one step: readers see the old or the new, never a part."""
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/_{name}-{uuid.uuid4().hex}"
    found, fs = hadoop_path(spark, draft)
    stream = fs.create(found, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename_over(spark, draft, path)
