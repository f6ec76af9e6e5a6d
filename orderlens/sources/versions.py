"""Datasets that are replaced as a whole while others read them.

Each state of a dataset is a folder of its own, ``v000001``, ``v000002`` and so on. A new one is invisible until
it is published, which creates one empty file: readers see the old state or the new one, never a mixture. Older
states stay, since someone may still be reading them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderlens.sources import storage

_CLAIMED, _PUBLISHED = ".claimed", ".published"


def _numbers(spark: SparkSession, root: str, suffix: str) -> list[int]:
    found = storage.list_files(spark, root, suffix) if storage.path_exists(spark, root) else []
    return [int(path.rsplit("/v", 1)[1].removesuffix(suffix)) for path in found]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest published state, if there is one."""
    numbers = _numbers(spark, root, _PUBLISHED)
    return f"{root}/v{max(numbers):06d}" if numbers else None


def new_version(spark: SparkSession, root: str) -> str:
    """A folder, not created yet, for the next state. Two writers never get the same one."""
    folder = f"{root}/v{max(_numbers(spark, root, _CLAIMED), default=0) + 1:06d}"
    storage.write_bytes(spark, folder + _CLAIMED, b"")
    return folder


def publish_version(spark: SparkSession, folder: str) -> None:
    """Let readers see the state in ``folder`` from now on."""
    storage.write_bytes(spark, folder + _PUBLISHED, b"")
