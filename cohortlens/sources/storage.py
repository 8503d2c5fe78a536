"""Where jobs keep their outputs, and small file-system checks.

Outputs that later jobs reuse (the unified table, a trained model, stream
checkpoints) live under a workspace folder. It is taken from the session: the
setting ``spark.cohortlens.workspace`` if present, else a ``cohortlens`` folder
under ``spark.checkpoint.dir``, the shared folder a cluster names for lineage
cuts. Only a local-mode session without either setting gets a fresh temporary
folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.cohortlens.workspace"
# Bumped when the layout or meaning of stored outputs changes, so old outputs are not reused.
OUTPUT_VERSION = "v2"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a temporary one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    explicit = _conf(spark, WORKSPACE_CONF)
    if explicit:
        return explicit.rstrip("/")
    base = _conf(spark, "spark.checkpoint.dir")
    if base:
        return base.rstrip("/") + "/cohortlens"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="cohortlens-ws-")
    spark.conf.set(WORKSPACE_CONF, path)
    return path


def input_key(data_dir: str) -> str:
    """Stable folder name for outputs derived from one input folder."""
    norm = os.path.normpath(data_dir.rstrip("/"))
    digest = hashlib.sha1(f"{OUTPUT_VERSION}:{norm}".encode()).hexdigest()[:12]
    return f"{os.path.basename(norm) or 'data'}-{digest}"


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{workspace(spark)}/{input_key(data_dir)}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the workspace for one run."""
    return f"{workspace(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text document (for example run metadata) to any Hadoop
    file system; an existing file is an error, never replaced."""
    p, fs = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text document written by ``write_text`` or ``publish``."""
    p, fs = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of a file, or of every file under a folder."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toUri().getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


# Versioned outputs ------------------------------------------------------------
#
# Jobs never delete or overwrite an earlier output. Each run writes a new version
# folder and then publishes it by creating a new marker file under
# ``<base>/_published``; readers take the newest marker. A run that fails before
# publishing leaves the previous version current.


def _stamp() -> str:
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_version(base: str) -> str:
    """A folder name for a new version under ``base`` (not created yet)."""
    return f"{base.rstrip('/')}/v-{_stamp()}"


def publish(spark: SparkSession, base: str, version: str) -> None:
    """Make ``version`` the current output of ``base``."""
    p, fs = _fs_path(spark, f"{base.rstrip('/')}/_published/{_stamp()}")
    out = fs.create(p, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()


def latest(spark: SparkSession, base: str) -> str | None:
    """The current version folder of ``base``, or None if nothing was published."""
    p, fs = _fs_path(spark, f"{base.rstrip('/')}/_published")
    if not fs.exists(p):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(p))
    names = [n for n in names if not n.startswith((".", "_"))]
    if not names:
        return None
    return read_text(spark, f"{base.rstrip('/')}/_published/{names[-1]}").strip() or None
