"""Commit table changes atomically on file systems without atomic directory renames.

Each write goes to a new directory and is committed by creating a small numbered manifest::

    <path>/v00000002-9f3c1a7be204/part-...
    <path>/_manifests/00000002.json

Readers use the latest manifest, so a run that fails, is interrupted or loses a race to a concurrent
writer has no visible effect. Older versions are retained because readers may still be using them.
"""

import json
import re
from bisect import bisect
from collections.abc import Callable
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.storage import Storage

Manifest = dict[str, Any]

MANIFESTS_FOLDER = "_manifests"
VERSION_PATTERN = r"v(\d{8})-[0-9a-f]{12}"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to the same path since this one opened it."""


class VersionedFolder:
    """A snapshot of a versioned directory at open time, plus commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("The target must be named.")
        self.storage = Storage(spark, path)
        self.path = self.storage.root
        self.manifest = self._latest_manifest()

    def publish(self, write_version: Callable[[str], Manifest]) -> None:
        """Call ``write_version`` with a new subdirectory name and commit the metadata it returns.

        The metadata's ``builds_on`` lists earlier versions whose files remain part of the output.
        """
        number = self.manifest.get("number", 0) + 1
        version = self.storage.reserve(f"v{number:08d}")
        try:
            manifest = {"number": number, "version": version, **write_version(version)}
        except BaseException:
            self.storage.discard(version)
            raise
        try:
            self.storage.create_text(_manifest_name(number), json.dumps(manifest))
        except FileExistsError as error:
            self.storage.discard(version)
            raise ConcurrentWriteError(
                f"{self.path} changed while this run wrote."
            ) from error
        self.manifest = manifest

    def versions(self) -> dict[str, bool]:
        """Map each version directory to whether the current manifest references it.

        Unreferenced versions, including orphans from killed runs, are left to the owner's retention
        policy. Versions whose writes may still be in progress are omitted.
        """
        if not self.manifest:
            return {}
        active_versions = {
            self.manifest["version"],
            *self.manifest.get("builds_on", []),
        }
        return {
            f"{self.path}/{name}": name in active_versions
            for name in self.storage.children()
            if (version_match := re.fullmatch(VERSION_PATTERN, name))
            and int(version_match[1]) <= self.manifest["number"]
        }

    def _latest_manifest(self) -> Manifest:
        """Load the latest manifest. Gapless numbering allows exponential search without listing."""

        def is_missing(number: int) -> bool:
            return not self.storage.exists(_manifest_name(number))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        latest = bisect(range(1, upper_bound), False, upper_bound // 2, key=is_missing)
        return (
            json.loads(self.storage.read_text(_manifest_name(latest))) if latest else {}
        )


def _manifest_name(number: int) -> str:
    return f"{MANIFESTS_FOLDER}/{number:08d}.json"
