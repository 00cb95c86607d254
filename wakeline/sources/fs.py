"""File operations through Hadoop's FileSystem API, so they work on any store
Spark can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # local disk: unwrap to the raw file system, which writes no checksum side files
        wrapper = jvm.java.lang.Class.forName("org.apache.hadoop.fs.FilterFileSystem")
        while wrapper.isInstance(fs):
            fs = fs.getRawFileSystem()
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (none when it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]


def versions(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and modification time of the file ``path``, or of each file in that folder."""
    fs, p = _fs_path(spark, path)
    found = fs.listStatus(p)
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in found))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its missing parents."""
    fs, p = _fs_path(spark, folder)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Delete a path this library created itself."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, recursive)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, replacing a file already at ``dst`` in the same step.

    A stop in between leaves the old file or the new one, never neither.
    """
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if fs.getUri().getScheme() != "file" and fs.exists(d):
        # only FileContext replaces on stores other than local disk, where a plain rename does
        hadoop = _jvm(spark).org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(fs.makeQualified(s), fs.makeQualified(d), options)
    elif not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file by writing a sibling and renaming it into place."""
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, p = _fs_path(spark, tmp)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    rename(spark, tmp, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a sibling and renaming it into place."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = _jvm(spark)
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def join(base: str, *parts: str) -> str:
    """Join path parts with single slashes, whether or not ``base`` ends with one."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for intermediate output under the session's checkpoint folder.

    The checkpoint folder is the shared storage a cluster names in
    ``spark.checkpoint.dir``; a job never falls back to machine-local disk.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        # a single-machine session has no shared storage to name: its own disk is the cluster
        import tempfile

        base = tempfile.mkdtemp(prefix="wakeline-")
        sc.setCheckpointDir(base)
    return join(base, f"wakeline-{name}-{uuid.uuid4().hex[:12]}")
