"""Session settings, the shared work folder and versioned job outputs.

Jobs cut lineage with reliable checkpoints and write their tables under a
shared folder.  Both come from the session: ``spark.checkpoint.dir`` (or a
checkpoint folder already set on the SparkContext) names the shared folder
of the cluster, and ``spark.basketry.output.dir`` may name a separate output
root.  Only a local-mode session without any setting gets a fresh private
folder, which is what tests and single-machine runs use.

Jobs that store one table write it into a fresh ``run-<time>-<id>`` folder and
mark it complete with a ``_COMMITTED`` marker.  The whole mining jobs, which
store several tables and a report, keep them in one place, ``latest``, where a
rerun replaces them (see :class:`LatestOutput`).
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.basketry.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job expects; a cluster deployment sizes shuffle partitions and
# file splits to its own data volume.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, making sure the SparkContext uses it.

    Reads ``spark.checkpoint.dir`` or the SparkContext's checkpoint folder.
    When neither is set, a local session gets a fresh private folder; a
    cluster session raises, since a machine-local folder would be wrong there.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach before running basket jobs"
            )
        configured = tempfile.mkdtemp(prefix="basketry-work-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.basketry.output.dir`` or a folder in the work dir."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    root = _join(work_dir(spark), "outputs")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of any executor, and the
    returned plan has no history, so iterative jobs keep short plans.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared work folder and read it back.

    Cuts the lineage as ``checkpoint`` does, but takes a fraction of its space for long texts and
    arrays, and later steps read only the columns that they use.
    """
    path = _join(work_dir(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system, as (path, file system)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text_file(spark: SparkSession, rows: DataFrame, path: str, separator: str = "\n") -> None:
    """Write a one-column frame, in the order of its partitions, as a single text file at ``path``.

    Spark writes the parts in parallel into a fresh folder beside ``path``.  They are
    joined there, and the finished file then takes the place of an earlier one in one
    step, so a run that stops leaves the earlier file whole.  A folder at ``path`` is
    never replaced.
    """
    folder = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex}"
    rows.write.text(folder, lineSep=separator)
    written, fs = hadoop_path(spark, folder)
    _join_parts(spark, folder, f"{folder}/whole", path)
    fs.delete(written, True)


def write_text_files(spark: SparkSession, rows: DataFrame, number: str, paths: dict[int, str], separator: str, endings: dict[int, str]) -> None:
    """Write many text files in one job: each row's text goes to the path of its ``number``, in the order of the partitions.

    Files without rows are written too.  ``endings`` are added after the last separator of a file.  Each file
    replaces an earlier one in one step.
    """
    folder = _join(work_dir(spark), "texts", uuid.uuid4().hex)
    rows.write.partitionBy(number).text(folder, lineSep=separator)
    for n, path in paths.items():
        whole = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex}"
        _join_parts(spark, _join(folder, f"{number}={n}"), whole, path, endings.get(n, ""))
    written, fs = hadoop_path(spark, folder)
    fs.delete(written, True)


def _join_parts(spark: SparkSession, folder: str, whole: str, path: str, ending: str = "") -> None:
    """Join the part files of ``folder``, if there is one, into the file ``whole`` and move that to ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    written, source_fs = hadoop_path(spark, folder)
    target, _ = hadoop_path(spark, path)
    joined, fs = hadoop_path(spark, whole)
    listed = source_fs.listStatus(written) if source_fs.exists(written) else []
    out = fs.create(joined)
    for _, part in sorted((s.getPath().getName(), s.getPath()) for s in listed if s.getPath().getName().startswith("part-")):
        source = source_fs.open(part)
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
        source.close()
    out.write(bytearray(ending.encode()))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(joined, target, options)


class LatestOutput:
    """The tables and files of a whole job at one path, replaced by each run.

    ``state.txt`` says ``writing`` from the first table on and ``complete`` after the last.  A run
    that stops half way leaves ``writing`` there, so its tables aren't mistaken for a result; the
    next one overwrites them all.  Only one run of a job may write to a path at a time.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.path = _join(root or output_root(spark), job, "latest")
        path, fs = hadoop_path(spark, self.path)
        fs.mkdirs(path)
        self._set_state("writing")

    def _set_state(self, state: str) -> None:
        write_text_file(self.spark, self.spark.createDataFrame([(state,)], "state string").coalesce(1), _join(self.path, "state.txt"))

    def table_path(self, name: str) -> str:
        return _join(self.path, name)

    def commit(self) -> None:
        """Mark the output complete."""
        self._set_state("complete")


class StagedRun:
    """The stages of a job, each stored before the next one starts.

    A run that stopped goes on after its last finished stage, if the files of its inputs are still
    the same; otherwise, and after a complete run, all stages run anew in a fresh folder.
    """

    def __init__(self, spark: SparkSession, job: str, inputs: list[DataFrame], root: str | None = None):
        self.spark = spark
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
        known = [df.select(file).distinct().agg(F.bit_xor("file")).first()[0] for df in inputs]
        self.state_path = _join(root or output_root(spark), job, f"{zlib.crc32(repr(known).encode()):08x}.txt")
        path, fs = hadoop_path(spark, self.state_path)
        state = spark.read.text(self.state_path).first()[0] if fs.exists(path) else ""
        self.run_id = state.removeprefix("writing ") if state.startswith("writing ") else f"run-{uuid.uuid4().hex}"
        self.path = _join(root or output_root(spark), job, self.run_id)
        self._set_state("writing")

    def _set_state(self, state: str) -> None:
        rows = self.spark.createDataFrame([(f"{state} {self.run_id}",)], "state string").coalesce(1)
        write_text_file(self.spark, rows, self.state_path)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The rows of a finished stage, or else those of ``build()``, stored as Parquet and read back."""
        path = _join(self.path, name)
        finished, fs = hadoop_path(self.spark, _join(path, "_SUCCESS"))
        if not fs.exists(finished):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self) -> None:
        """Mark the run complete, so that the next one starts anew."""
        self._set_state("complete")


def latest_output(spark: SparkSession, job: str, root: str | None = None) -> str:
    """The folder of a job's complete output; an error if there is none, or only half of one."""
    folder = _join(root or output_root(spark), job, "latest")
    path, fs = hadoop_path(spark, _join(folder, "state.txt"))
    state = spark.read.text(_join(folder, "state.txt")).first()[0] if fs.exists(path) else "missing"
    if state != "complete":
        raise FileNotFoundError(f"the output of {job} in {folder} is {state}")
    return folder


class JobRun:
    """One run of a job: a fresh output folder per run, committed at the end."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.job = job
        self.root = _join(root or output_root(spark), job)
        stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
        self.run_id = f"run-{stamp}-{uuid.uuid4().hex[:8]}"
        self.path = _join(self.root, self.run_id)

    def table_path(self, name: str) -> str:
        return _join(self.path, name)

    def commit(self) -> None:
        """Mark the run complete; readers only ever see committed runs."""
        marker = self.spark.createDataFrame([(self.run_id,)], "run_id string")
        marker.coalesce(1).write.mode("errorifexists").text(_join(self.path, "_COMMITTED"))


def table_path(sf_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a data folder."""
    return os.path.join(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(sf_dir, name))
