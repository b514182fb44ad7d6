"""Whole folders or nothing, on stores that can't move files.

An object store moves a folder by copying file after file, so a stop halfway leaves
a part that looks finished.  Here nothing is moved.  Every attempt writes to a folder
of its own, ``<root>/<name>/attempt=<id>``; once all its files are there, one empty
file, ``<root>/_published/<name>@<id>``, makes it count.  Readers go by these marks
alone, so what a stopped attempt left is never read and needs no clearing away.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyfold import session

#: Asks a bucket to encrypt what is written; other stores ignore it.
ENCRYPTED = {"fs.s3a.encryption.algorithm": "AES256"}
_MARKS = "_published"


class AlreadyPublishedError(RuntimeError):
    """A folder that is already complete was published again."""


def _split(path: str) -> tuple[str, str]:
    root, _, name = path.rstrip("/").rpartition("/")
    return root, name


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """Data folder of every published name under ``root``, from one listing.

    Should two attempts have finished a name in the same moment, the one begun first has it.
    """
    root, found = root.rstrip("/"), {}
    for mark in session.list_files(spark, f"{root}/{_MARKS}"):
        name, _, attempt = mark.rpartition("@")
        if name:
            found[name] = min(attempt, found.get(name, attempt))
    return {name: f"{root}/{name}/attempt={attempt}" for name, attempt in found.items()}


def data_path(spark: SparkSession, path: str) -> str | None:
    """Where the data of a published folder lies; None if it isn't complete."""
    root, name = _split(path)
    return published(spark, root).get(name)


def new_attempt(path: str) -> str:
    """A folder for one attempt to publish ``path``; later ones sort behind it."""
    return f"{path.rstrip('/')}/attempt={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a fresh folder, then make it the data of ``path``; returns that folder.

    A path that is already complete is refused, also when another job completed
    it meanwhile.  Of two that finish in the same moment, one is refused.
    """
    if data_path(spark, path):
        raise AlreadyPublishedError(path)
    target = new_attempt(path)
    write(target)
    if data_path(spark, path):
        raise AlreadyPublishedError(path)
    root, name = _split(path)
    session.create_empty_file(spark, f"{root}/{_MARKS}/{name}@{target.rpartition('=')[2]}")
    if data_path(spark, path) != target:
        raise AlreadyPublishedError(path)
    return target


def publish_parquet(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Publish ``df`` as Parquet under ``path``."""
    publish(spark, path, lambda target: df.write.options(**ENCRYPTED).parquet(target))
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The published Parquet data of ``path``."""
    found = data_path(spark, path)
    if found is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(found)


def read_all_parquet(spark: SparkSession, root: str) -> DataFrame:
    """All published Parquet folders under ``root`` together; a name like ``run_id=x`` becomes a column."""
    return spark.read.option("basePath", root).parquet(*published(spark, root).values()).drop("attempt")
