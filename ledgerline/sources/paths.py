"""Helpers for paths that may arrive as URIs (``file:/x``) or plain local paths."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def local_path(path: str) -> str:
    """A plain path for local (or mounted shared) storage; ``file:`` URIs are unwrapped.

    Other schemes are rejected, since the callers use POSIX file operations.
    """
    if path.startswith("file:"):
        return urlparse(path).path or "/"
    if "://" in path:
        raise ValueError(f"{path!r} is not on a local or mounted file system")
    return path


def filesystem_for(path: str):
    """A pyarrow file system and the path inside it, for local paths and URIs alike."""
    from pyarrow import fs as pafs

    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), local_path(path)
    return pafs.FileSystem.from_uri(path)


def _hadoop(spark: SparkSession, path: str):
    """Hadoop's file context and path object for ``path``."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    at = jvm.org.apache.hadoop.fs.Path(path)
    return jvm.org.apache.hadoop.fs.FileContext.getFileContext(at.toUri(), conf), at


def _is_local(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def publish_folder(spark: SparkSession, draft: str, target: str) -> bool:
    """Give a finished folder its final name in one step; False if that name is taken."""
    if _is_local(draft):
        try:
            os.rename(local_path(draft), local_path(target))
            return True
        except OSError:
            if os.path.exists(local_path(target)):
                return False
            raise
    files, source = _hadoop(spark, draft)
    target_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    plain = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(source, target_path, plain)
        return True
    except Exception:
        if files.util().exists(target_path):
            return False
        raise


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    if _is_local(folder):
        folder = local_path(folder)
        return os.listdir(folder) if os.path.isdir(folder) else []
    files, at = _hadoop(spark, folder)
    return [s.getPath().getName() for s in files.util().listStatus(at)] \
        if files.util().exists(at) else []
