"""Helpers for working directories and small metadata files on Spark's configured file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode, where executors share
    one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playledger-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory that is deleted on success and kept for recovery on failure."""
    folder = f"{parent}/staging-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    yield folder
    fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def list_data_files(spark: SparkSession, folder: str) -> list[PurePosixPath]:
    """Recursively list the files visible to Spark readers, as paths relative to ``folder``."""
    file_uris = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).inputFiles()
    dir_segment = f"/{PurePosixPath(folder).name}/"
    return [PurePosixPath(unquote(uri).rpartition(dir_segment)[2]) for uri in file_uris]


def listing_fingerprint(spark: SparkSession, location: str) -> int | None:
    """Hash the paths, sizes and modification times of the files matching a path or glob."""
    file_hash = xxhash64("path", "length", "modificationTime")
    return spark.read.load(location, "binaryFile").agg(bit_xor(file_hash)).first()[0]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def require_outside(spark: SparkSession, source: str, output: str) -> None:
    """Raise if overwriting the ``output`` directory would delete the input at ``source``."""
    if PurePosixPath(qualify_path(spark, source)).is_relative_to(
        qualify_path(spark, output)
    ):
        raise ValueError(f"the output folder {output} holds the input {source}")


def require_only_output(
    spark: SparkSession, folder: str, *partition_columns: str
) -> None:
    """Raise if a directory about to be overwritten contains anything other than Spark output."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return
    globs = [
        "part-*",
        ".*.crc",
        ".spark-staging-*",
        "_*",
        *(f"{c}=*" for c in partition_columns),
    ]
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{" + ",".join(globs) + "}"
    )
    if len(fs.listStatus(path, output_filter)) < len(fs.listStatus(path)):
        raise ValueError(f"{folder} holds other files, so it will not be replaced")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_record(spark: SparkSession, location: str, record: dict) -> None:
    """Write a small JSON record, overwriting any existing file."""
    write_bytes(spark, location, json.dumps(record).encode())


def read_json_record(spark: SparkSession, location: str) -> dict | None:
    """Read a JSON record; return None if the file is missing or was only partially written."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
