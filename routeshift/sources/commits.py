"""Commit manifests for output folders with fixed paths.

File systems cannot rename several folders atomically, so a small manifest, ``_commits/NUMBER.json``, is written
before any of them is moved. For each entry in the folder, it records the commit that wrote the entry and the size of
each of its files. It also names the hidden staging folder that holds the newest entries. Using the latest manifest, a
reader in any language can check whether the fixed paths are consistent, and locate the remaining entries if not.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum, auto
from typing import NamedTuple, Self

from pyspark.sql import SparkSession

from routeshift.workspace import file_sizes, list_names, move, read_text, write_text

_COMMITS_DIR = "_commits"
_COMMIT_FILE_PATTERN = re.compile(r"\d+\.json")


class InconsistentCommitError(OSError):
    """Entries that must be read together are incomplete, modified or from different commits."""


class EntryState(StrEnum):
    """An entry's status: fully published, fully staged, partially moved, modified, or not in the manifest."""

    PUBLISHED = auto()
    WAITING = auto()
    DIVIDED = auto()
    ALTERED = auto()
    UNRECORDED = auto()


class CommitEntry(NamedTuple):
    commit: int
    files: dict[str, int]


@dataclass(frozen=True)
class Commit:
    """A commit manifest. ``is_own`` is true if this process wrote the new entries."""

    spark: SparkSession
    folder: str
    number: int
    pending: str
    entries: dict[str, CommitEntry]
    is_own: bool = False

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Self | None:
        file_name = max(
            filter(
                _COMMIT_FILE_PATTERN.fullmatch,
                list_names(spark, f"{folder}/{_COMMITS_DIR}"),
            ),
            default=None,
        )
        if file_name is None:
            return None
        manifest = json.loads(read_text(spark, f"{folder}/{_COMMITS_DIR}/{file_name}"))
        entries = {
            name: CommitEntry(**entry) for name, entry in manifest["entries"].items()
        }
        return cls(
            spark,
            folder,
            manifest["commit"],
            f"{folder}/{manifest['pending']}",
            entries,
        )

    @classmethod
    def following(
        cls, previous: Self | None, spark: SparkSession, folder: str, staging_dir: str
    ) -> Self:
        """Build the next commit from a staging subfolder, carrying over previous entries that it does not replace."""
        number, entries = (
            (previous.number + 1, previous.entries) if previous else (0, {})
        )
        names = (
            name
            for name in list_names(spark, staging_dir)
            if not name.startswith(("_", "."))
        )
        new_entries = {
            name: CommitEntry(number, file_sizes(spark, staging_dir, name))
            for name in names
        }
        return cls(
            spark, folder, number, staging_dir, entries | new_entries, is_own=True
        )

    def record(self) -> None:
        """Commit by writing the manifest atomically. Fails if another writer has taken the commit number."""
        entries = {name: entry._asdict() for name, entry in self.entries.items()}
        manifest = {
            "commit": self.number,
            "pending": self.pending.rpartition("/")[2],
            "entries": entries,
        }
        write_text(
            self.spark,
            temp_path := f"{self.pending}/_commit.json",
            json.dumps(manifest, indent=1),
        )
        move(
            self.spark,
            temp_path,
            f"{self.folder}/{_COMMITS_DIR}/{self.number:08d}.json",
        )

    def state(self, name: str) -> EntryState:
        expected = self.entries[name].files
        staged, published = (
            file_sizes(self.spark, folder, name)
            for folder in (self.pending, self.folder)
        )
        if staged == expected:
            return EntryState.WAITING
        if published == expected:
            return EntryState.PUBLISHED
        return (
            EntryState.DIVIDED if staged | published == expected else EntryState.ALTERED
        )


def committed_paths(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[str]:
    """Resolve the paths of entries from one commit. A folder without manifests, such as a copy, is not validated."""
    commit = Commit.latest(spark, folder)
    if commit is None:
        return [f"{folder}/{name}" for name in names]
    commit_numbers = {
        name: commit.entries[name].commit if name in commit.entries else None
        for name in names
    }
    if None in commit_numbers.values() or len(set(commit_numbers.values())) > 1:
        raise InconsistentCommitError(
            f"{folder} holds a mixed set, from the commits {commit_numbers}"
        )
    dir_by_state = {EntryState.PUBLISHED: folder, EntryState.WAITING: commit.pending}
    states = map(commit.state, names)
    paths = []
    for name, state in zip(names, states):
        if state not in dir_by_state:
            raise InconsistentCommitError(f"{folder}/{name} is {state}")
        paths.append(f"{dir_by_state[state]}/{name}")
    return paths
