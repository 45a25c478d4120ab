"""Staged files that are replaced all at once.

Every run writes its files to a new folder inside the staging folder. Only when
they are complete is the run made the current one, by an empty file whose
name holds a rising number and the folder's name. Whatever stops a run before that
leaves the files of the last complete run in force.

Folders of earlier runs stay until the storage's own clean-up rules remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from chartlake.plans.storage import mark, names_in

_MARKS = "_current"


def new_run(staging_dir: str) -> str:
    """A folder for the files of one run."""
    return f"{staging_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def make_current(spark: SparkSession, run: str) -> None:
    """Put the complete files of ``run`` in force."""
    staging_dir, _, name = run.rpartition("/")
    marks = names_in(spark, f"{staging_dir}/{_MARKS}")
    number = int(marks[-1].partition("-")[0]) + 1 if marks else 1
    mark(spark, f"{staging_dir}/{_MARKS}/{number:012d}-{name}")


def current_files(spark: SparkSession, staged: str) -> str:
    """Where the files in force are, for a staging folder or its ``*.csv`` glob.

    A folder or glob without runs, such as one filled by other tools, is returned as it is.
    """
    folder, _, last = staged.rstrip("/").rpartition("/")
    is_glob = last == "*.csv"
    if any(c in (folder if is_glob else staged) for c in "*?[{"):
        return staged
    staging_dir = folder if is_glob else staged.rstrip("/")
    marks = names_in(spark, f"{staging_dir}/{_MARKS}")
    return f"{staging_dir}/{marks[-1].partition('-')[2]}/*.csv" if marks else staged
