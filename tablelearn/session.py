"""Session helpers: shared scratch folder, model store and input fingerprints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

MODEL_DIR_CONF = "tablelearn.model.dir"


def local_session(app: str = "tablelearn", partitions: int = 8) -> SparkSession:
    """A local session configured the way the test-suite and examples expect."""
    spark = (
        SparkSession.builder.master("local[*]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    On a cluster it must be configured. In local mode, when it is unset, a
    fresh temporary folder is created and registered for this session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablelearn-"))
    return sc.getCheckpointDir().rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """Root of the model and derived-table store (``tablelearn.model.dir``)."""
    configured = spark.conf.get(MODEL_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return scratch_dir(spark) + "/tablelearn-store"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".inprogress")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    fs.rename(tmp, jpath)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote itself (used for model overwrite)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short digest of input paths with their sizes and modification times.

    Derived tables and fitted models are stored under this digest, so a job
    reuses them only while its inputs are unchanged.
    """
    h = hashlib.sha1()
    for p in paths:
        fs, jpath = _fs(spark, p)
        h.update(p.encode())
        if fs.exists(jpath):
            st = fs.getFileStatus(jpath)
            if st.isDirectory():
                cs = fs.getContentSummary(jpath)
                h.update(f"{cs.getLength()}:{cs.getFileCount()}:{st.getModificationTime()}".encode())
            else:
                h.update(f"{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def materialize(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()``, but the result is planned from
    its real file sizes. A checkpointed plan keeps the size estimate of the
    plan it replaced, and in iterative jobs (join, checkpoint, join again)
    those estimates compound until planning itself becomes the bottleneck.
    Every call writes a new folder, so readers of earlier results are never
    disturbed. ``replaces`` is a result of an earlier call that nothing reads
    any more; its folder is removed once the new one is written.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = spark.read.parquet(path)
    out._written_to = path
    if getattr(replaces, "_written_to", None):
        delete_path(spark, replaces._written_to)
    return out
