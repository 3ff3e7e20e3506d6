"""Putting new folders in the place of stored ones so that a stop at any point loses nothing.

A replacement moves the old folders aside and the new ones to their names. No file system does that
in one step, so the renames are first noted in a journal beside the datasets. A run that stops between
them leaves its note open, and whoever opens the dataset next finishes the renames. New folders are
complete before the note is written, so going on is always right. Notes are closed, not deleted.

A dataset has one writer at a time; readers may come at any time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from footfall.session import join_path
from footfall.sources import files

JOURNAL = "_journal"


def replace_folders(spark: SparkSession, location: str, name: str, moves: list[tuple[str, str]]) -> None:
    """Make the renames ``moves``, in order, as one replacement of the dataset ``name``.

    Sources and targets are paths below ``location``. A target must be free when its turn comes.
    """
    note = join_path(location, JOURNAL, name, uuid.uuid4().hex[:12])
    files.write_text(spark, f"{note}.new", json.dumps(moves))
    files.move(spark, f"{note}.new", f"{note}.open")
    finish_replacements(spark, location, name)


def finish_replacements(spark: SparkSession, location: str, name: str) -> None:
    """Make the renames that a stopped replacement of the dataset ``name`` left over."""
    for note in files.data_files(spark, join_path(location, JOURNAL, name)):
        if note.endswith(".open"):
            for source, target in json.loads(files.read_text(spark, note)):
                files.move_unless_done(spark, join_path(location, source), join_path(location, target))
            files.move_unless_done(spark, note, f"{note.removesuffix('.open')}.done")
