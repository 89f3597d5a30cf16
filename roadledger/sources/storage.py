"""File operations missing from the DataFrame API, for any file system that Spark supports.

This module only deletes temporary folders that it created itself.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern, relative to `folder`."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless `path` does not exist or contains only previous Spark output.

    This prevents a mistyped output path from overwriting unrelated files.
    """
    unrelated = [
        name
        for name in glob_paths(spark, path, "*")
        if not name.startswith(("part-", "_", "."))
    ]
    if unrelated or is_file(spark, path):
        raise FileExistsError(
            f"{path} is not an earlier output, so it will not be replaced"
        )


def publish_file(spark: SparkSession, source: str, target: str) -> None:
    """Stage a copy of `source` and rename it to `target`, so readers never see a partial file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    target_path = target_fs.makeQualified(target_path)
    gateway = spark.sparkContext._gateway
    if is_instance_of(gateway, target_fs, hadoop.ChecksumFileSystem):
        # The local file system would otherwise leave a .crc file next to every report.
        target_fs = target_fs.getRawFileSystem()
    # Use a fixed name so the next run overwrites any staging file left by an interrupted run.
    staging_path = hadoop.Path(
        target_path.getParent(), f".{target_path.getName()}.incoming"
    )
    hadoop.FileUtil.copy(
        source_fs, source_path, target_fs, staging_path, False, True, conf
    )

    rename_options = gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(target_path.toUri(), conf)
    file_context.rename(staging_path, target_path, rename_options)


@contextmanager
def replacement_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces the folder at `path` if the block succeeds.

    The previous version is untouched until then. It is then kept as a hidden sibling folder with a
    `.superseded` suffix, for a retention policy to remove.
    """
    require_replaceable(spark, path)
    fs, target = _resolve_hadoop_path(spark, path)
    target = fs.makeQualified(target)
    prefix = f"{target.getParent()}/.{target.getName()}.{uuid.uuid4().hex}"
    staging, backup = (
        _resolve_hadoop_path(spark, f"{prefix}.{suffix}")[1]
        for suffix in ("new", "superseded")
    )
    try:
        yield staging.toString()
        target_cleared = not fs.exists(target) or fs.rename(target, backup)
        if not (target_cleared and fs.rename(staging, target)):
            raise OSError(f"the new version of {path} could not be moved into place")
    finally:
        fs.delete(staging, True)


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is shared by all executors and survives executor loss.

    It is configured with `spark.checkpoint.dir`. The setting is optional only in local mode, which
    falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="roadledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder, to be deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty folder under the shared folder and delete it when the block exits."""
    path = create_session_folder(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
