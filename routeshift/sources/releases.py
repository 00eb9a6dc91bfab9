"""Replace the output of a previous run without exposing partial writes to readers.

:func:`new_release` is for tables that the library reads back and that must be updated atomically. :func:`publishing`
is for files that external consumers expect at fixed paths. Both clean up their output if the job fails, and delete
superseded output only if this process wrote it. Output from other runs is left for its owner to clean up.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession

from routeshift.sources.commits import Commit
from routeshift.workspace import ManagedFolder, exists, file_sizes, list_names, move

_log = logging.getLogger(__name__)

_COMPLETION_MARKERS_DIR = "_complete"
_RELEASE_NAME_PATTERN = re.compile(r"(?P<number>\d+)-(?P<kind>full|changes)-\w+")


class Release(NamedTuple):
    number: int
    kind: str
    path: str


def list_releases(spark: SparkSession, folder: str) -> list[Release]:
    """List a folder's completed releases, oldest first. A full snapshot sorts after the changes that it includes."""
    markers = filter(
        None,
        map(
            _RELEASE_NAME_PATTERN.fullmatch,
            list_names(spark, f"{folder}/{_COMPLETION_MARKERS_DIR}"),
        ),
    )
    return sorted(
        Release(int(marker["number"]), marker["kind"], f"{folder}/{marker.string}")
        for marker in markers
    )


def latest_release(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed release."""
    releases = list_releases(spark, folder)
    if not releases:
        raise FileNotFoundError(f"No complete release in {folder}")
    return releases[-1].path


class PendingRelease(ManagedFolder):
    """A release that is not visible to readers until it is published."""

    def __init__(
        self, spark: SparkSession, folder: str, number: int, kind: str = "full"
    ) -> None:
        super().__init__(spark, folder, f"{number:08d}-{kind}")
        self.number = number

    def publish(self) -> None:
        self.leave_marker(_COMPLETION_MARKERS_DIR)


# Output written by this process: releases by path, and file sizes by published path.
_own_releases: dict[str, PendingRelease] = {}
_own_files: dict[str, dict[str, int]] = {}
_commit_lock = Lock()


@contextmanager
def new_release(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new output path, and publish it as the next release if the block succeeds.

    Readers only see subfolders that have a marker in ``_complete``, which is written last. Nothing is renamed, so
    this is atomic on object stores too.
    """
    previous_releases = list_releases(spark, folder)
    release = PendingRelease(
        spark, folder, previous_releases[-1].number + 1 if previous_releases else 0
    )
    try:
        yield release.path
    except BaseException:
        release.discard()
        raise
    release.publish()
    for path in _own_releases.keys() & {
        superseded.path for superseded in previous_releases
    }:
        _own_releases.pop(path).discard()
    _own_releases[release.path] = release


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging folder. If the block succeeds, move each entry into ``folder`` under the same name.

    The entries are committed atomically when their :class:`Commit` is recorded. A failure before that changes nothing.
    After that they are durable, and :func:`finish_publishing` or the next run completes any remaining moves.

    Replaced entries are moved to ``_superseded``. Spark and most other readers skip names that begin with an
    underscore, so they see exactly one copy of each entry.
    """
    staging = ManagedFolder(spark, folder, "_pending")
    with ExitStack() as rollback:
        rollback.callback(staging.discard)
        yield staging.path
        with _commit_lock:
            commit = Commit.following(
                finish_publishing(spark, folder), spark, folder, staging.path
            )
            commit.record()
            rollback.pop_all()
            _move_into_place(commit)
    staging.discard()


def finish_publishing(spark: SparkSession, folder: str) -> Commit | None:
    """Complete any committed moves left by an interrupted run, and return the latest commit."""
    commit = Commit.latest(spark, folder)
    if commit:
        _move_into_place(commit)
    return commit


def _move_into_place(commit: Commit) -> None:
    spark, folder = commit.spark, commit.folder
    for name, entry in commit.entries.items():
        staged_files = file_sizes(spark, commit.pending, name)
        if staged_files and staged_files == entry.files:
            _replace(spark, f"{commit.pending}/{name}", folder, name)
            _own_files[f"{folder}/{name}"] = entry.files if commit.is_own else {}
            continue
        # Object stores rename a folder file by file, so an earlier move may have only partly completed.
        for path in staged_files:
            if not exists(spark, f"{folder}/{path}"):
                move(spark, f"{commit.pending}/{path}", f"{folder}/{path}")


def _replace(spark: SparkSession, source: str, folder: str, name: str) -> None:
    target = f"{folder}/{name}"
    backup = ManagedFolder(spark, f"{folder}/_superseded", name)
    is_own = (
        bool(_own_files.get(target))
        and file_sizes(spark, folder, name) == _own_files[target]
    )
    if exists(spark, target):
        move(spark, target, backup.path)
    move(spark, source, target)
    if is_own:
        backup.discard()
    _log.info("Wrote %s", target)
