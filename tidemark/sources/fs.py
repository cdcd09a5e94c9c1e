"""Small file-system operations through Hadoop's ``FileSystem`` API.

Spark already carries a Hadoop client configured for whatever storage the
cluster uses (HDFS, S3A, ABFS, GCS, local), so paths here are any URI Spark
itself can read. Only metadata moves through the driver: one folder listing,
an existence check, a marker file.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_dir: bool
    length: int
    modification_time_ms: int


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Direct children of a folder. A missing folder raises ``FileNotFoundError``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(
            Entry(
                name=sp.getName(),
                path=sp.toString(),
                is_dir=bool(st.isDirectory()),
                length=int(st.getLen()),
                modification_time_ms=int(st.getModificationTime()),
            )
        )
    return sorted(out, key=lambda e: e.name)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of a folder's direct children, sorted, fetched in one call; empty if there is no folder."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    jvm = _jvm(spark)
    found = fs.listStatus(p)
    if len(found) == 0:
        return []
    paths = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))
    parent = found[0].getPath().getParent().toString().rstrip("/")
    return sorted(f",{paths[1:-1]}".split(f",{parent}/")[1:])


def size_and_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and number of visible files below a folder."""
    fs, p = _fs_and_path(spark, path)
    size = count = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        if not status.getPath().getName().startswith(("_", ".")):
            size, count = size + int(status.getLen()), count + 1
    return size, count


def has_files(spark: SparkSession, path: str) -> bool:
    """True when some visible file sits anywhere below ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, creating the parent of ``dst``."""
    fs, s = _fs_and_path(spark, src)
    d = _jvm(spark).org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


# Local storage lets a rename replace a file, so claims within one process take turns.
_CLAIM = threading.Lock()


def create_new(spark: SparkSession, path: str, content: str | bytes) -> bool:
    """Create a file, whole, only if there is none of that name; False when there is.

    The content is written beside it and renamed into place, so no reader ever
    meets an empty or half-written file, and of two writers one fails.
    """
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p.getParent())
    draft = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    out = fs.create(_fs_and_path(spark, draft)[1], False)
    try:
        out.write(bytearray(content.encode("utf-8") if isinstance(content, str) else content))
    finally:
        out.close()
    with _CLAIM:
        try:
            if not fs.exists(p) and fs.rename(_fs_and_path(spark, draft)[1], p):
                return True
        except Exception:  # some storage systems raise where others return False
            if not fs.exists(p):
                raise
    delete(spark, draft)
    return False


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, recursive))


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    set_modification_times(spark, {path: millis})


def set_modification_times(spark: SparkSession, millis: dict[str, int]) -> None:
    """Set the times of files of one file system, which is looked up once for all of them."""
    if not millis:
        return
    fs, _ = _fs_and_path(spark, next(iter(millis)))
    hadoop_path = _jvm(spark).org.apache.hadoop.fs.Path
    for path, at in millis.items():
        fs.setTimes(hadoop_path(path), int(at), -1)


def read_text(spark: SparkSession, path: str) -> str:
    """Whole content of one small file (a schema file or a lock), as UTF-8."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
