"""The full refresh: ingest, load and report in order, as one repeatable job.

Run it with ``spark-submit -m chartlake.plans.refresh`` or
``python -m chartlake.plans.refresh`` (see ``--help``).

Stages pass nothing but storage names: staged CSV chunks, the fact table and
the report tables. Each stage replaces its output as a whole, and a stage
runs only after the previous one succeeded, so:

- a failed ingest leaves the staged files, the fact table and the reports
  as they were;
- a run stopped at any point and started again with the same input ends
  with exactly the tables one uninterrupted run would leave: the restarted
  run rewrites every stage from the beginning, or, with a run log and
  ``resume``, from the first stage the stopped run had not completed;
- a rerun on a smaller input leaves nothing of the larger one.
"""

from __future__ import annotations

import argparse
import hashlib
import json
import time
from collections.abc import Callable
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.plans.jobs import FACT_TABLE, REPORT_NAMES, ingest_job, load_job, report_job, saved_reports
from chartlake.plans.staging import current_files
from chartlake.schema import GLOBAL_REGION, TOP200
from chartlake.sinks.writers import qualified
from chartlake.sources.fs import filesystem_for

STAGES = ("ingest", "load", "report")


def input_fingerprint(spark: SparkSession, archive_paths: str | list[str], params: dict) -> str:
    """A digest of the archives (path, size, modification time) and the job parameters.

    Each archive is hashed where it is listed; only sums of the hashes leave Spark.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(archive_paths)
    )
    file = ["path", "length", F.unix_micros("modificationTime")]
    sums = [F.sum(F.xxhash64(F.lit(salt), *file).cast("decimal(38,0)")).cast("string") for salt in ("a", "b")]
    found = listing.agg(F.count("*"), *sums).first()
    text = json.dumps({"files": list(found), "params": params}, sort_keys=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


class RunLog:
    """Append-only record of refresh runs and their completed stages.

    ``<root>/starts/<start>-<fingerprint>`` marks a run's start;
    ``<root>/runs/<start>-<fingerprint>/<stage>.done`` a completed stage, with
    the place of its output as text. Nothing is ever deleted; a stage run again
    notes its new output.
    """

    def __init__(self, root: str):
        self.fs, self.root = filesystem_for(root.rstrip("/"))

    def _names(self, folder: str) -> list[str]:
        import pyarrow.fs as pafs

        info = self.fs.get_file_info(pafs.FileSelector(f"{self.root}/{folder}", allow_not_found=True))
        return sorted(i.base_name for i in info)

    def _write(self, path: str, text: str = "") -> None:
        self.fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with self.fs.open_output_stream(path) as f:
            f.write(text.encode())

    def resumable(self, fingerprint: str) -> str | None:
        """The latest run, if it was started with this fingerprint."""
        starts = self._names("starts")
        return starts[-1] if starts and starts[-1].endswith(f"-{fingerprint}") else None

    def start(self, fingerprint: str) -> str:
        run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 1_000_000_000:09d}-{fingerprint}"
        self._write(f"{self.root}/starts/{run}")
        return run

    def done(self, run: str) -> dict[str, str]:
        """Completed stages and the outputs noted for them."""
        found = {}
        for name in self._names(f"runs/{run}"):
            if name.endswith(".done"):
                with self.fs.open_input_file(f"{self.root}/runs/{run}/{name}") as f:
                    found[name.removesuffix(".done")] = f.read().decode()
        return found

    def mark(self, run: str, stage: str, output: str) -> None:
        self._write(f"{self.root}/runs/{run}/{stage}.done", output)


def _outputs(spark: SparkSession, staging_dir: str, database: str) -> dict[str, str]:
    """Where each stage's output is now: the staged files in force, and the data files of the tables."""

    def files(*tables: str) -> str:
        held = [qualified(database, table) for table in tables]
        if not all(spark.catalog.tableExists(name.replace("`", "")) for name in held):
            return "none"
        listed = [spark.table(name).select(F.col("_metadata.file_path").alias("path")).distinct() for name in held]
        return str(list(reduce(DataFrame.union, listed).agg(F.count("*"), F.sum(F.xxhash64("path").cast("decimal(38,0)"))).first()))

    return {"ingest": current_files(spark, staging_dir), "load": files(FACT_TABLE), "report": files(*REPORT_NAMES)}


def full_refresh(
    spark: SparkSession,
    archive_paths: str | list[str],
    staging_dir: str,
    database: str,
    region: str = GLOBAL_REGION,
    chart: str = TOP200,
    rank: int = 1,
    max_rows_per_file: int = 1_000_000,
    on_stage: Callable[[str], None] | None = None,
    run_log: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run ingest, load and report; return the four saved reports, tagged by name.

    ``on_stage`` is called with each stage name just before the stage runs
    (for progress reporting or to stop a run at a chosen point). With a
    ``run_log`` folder, each run and each completed stage is recorded there;
    with ``resume`` as well, a run whose latest predecessor had the same
    archives and parameters skips the stages that predecessor completed and
    continues from the first one it did not, or whose output is no longer the one it left.
    """
    params = {
        "staging": staging_dir, "database": database, "region": region, "chart": chart,
        "rank": rank, "max_rows": max_rows_per_file,
    }
    log = RunLog(run_log) if run_log else None
    run, completed = None, []
    if log is not None:
        fingerprint = input_fingerprint(spark, archive_paths, params)
        run = log.resumable(fingerprint) if resume else None
        if run:
            noted, outputs = log.done(run), _outputs(spark, staging_dir, database)
            completed = list(takewhile(lambda stage: noted.get(stage) == outputs[stage], STAGES))
        run = run or log.start(fingerprint)

    def step(stage: str, work: Callable[[], object]) -> None:
        if stage in completed:
            return
        if on_stage is not None:
            on_stage(stage)
        work()
        if log is not None:
            log.mark(run, stage, _outputs(spark, staging_dir, database)[stage])

    step("ingest", lambda: ingest_job(spark, archive_paths, staging_dir, max_rows_per_file))
    step("load", lambda: load_job(spark, f"{staging_dir.rstrip('/')}/*.csv", database))
    step(
        "report",
        lambda: report_job(spark, qualified(database, FACT_TABLE), database, region=region, chart=chart, rank=rank),
    )
    return saved_reports(spark, database)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Full refresh of the chart fact table and reports.")
    parser.add_argument("--input", required=True, help="zip archives: a file, folder or glob")
    parser.add_argument("--staging", required=True, help="folder for the staged CSV chunks")
    parser.add_argument("--database", default="charts")
    parser.add_argument("--region", default=GLOBAL_REGION)
    parser.add_argument("--chart", default=TOP200)
    parser.add_argument("--rank", type=int, default=1)
    parser.add_argument("--max-rows-per-file", type=int, default=1_000_000)
    parser.add_argument("--run-log", help="folder recording runs and completed stages")
    parser.add_argument("--resume", action="store_true", help="skip stages the last identical run completed")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("chartlake-full-refresh").getOrCreate()
    reports = full_refresh(
        spark,
        args.input,
        args.staging,
        args.database,
        region=args.region,
        chart=args.chart,
        rank=args.rank,
        max_rows_per_file=args.max_rows_per_file,
        run_log=args.run_log,
        resume=args.resume,
    )
    for row in reports.groupBy("report").count().collect():
        print(f"{row['report']}: {row['count']} rows")


if __name__ == "__main__":
    main()
