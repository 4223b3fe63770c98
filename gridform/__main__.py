"""Command-line entry point: `python -m gridform JOB DATA_DIR [options]`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from gridform.catalog import JOBS, get_job_summary
from gridform.runtime import build_session
from gridform.settings import DEFAULTS, Settings
from gridform.sources.store import StoredTable


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_event(text: str) -> tuple[int, str]:
    season, name = text.split(":", 1)
    return int(season), name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridform",
        description="Run one job on a folder of input tables.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:26}{get_job_summary(name)}" for name in JOBS),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs below")
    add("data_dir", metavar="DATA_DIR", help="the folder of input tables")
    add("--out-dir", help="where the job keeps its tables, models and progress")
    add(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the ISO instant that counts as now",
    )
    add(
        "--event",
        type=_parse_event,
        metavar="SEASON:NAME",
        help="keep leaderboards and held-out rankings to one event",
    )
    add(
        "--window",
        type=int,
        default=DEFAULTS.window,
        help="how many events form looks back on",
    )
    add(
        "--csv-dir",
        help="a folder of season CSV files to read in place of the table season_files",
    )
    add("--cache-dir", help="where downloaded seasons are saved")
    add("--model-dir", help="where the classifier is saved and loaded")
    add(
        "--files-per-batch",
        type=int,
        help="the most input files that a stream takes into one batch",
    )
    add(
        "--poll-interval",
        help="keep a stream running and look for input this often, such as '30 seconds'",
    )
    add("--save-as", metavar="PATH", help="store the job's result as a table here")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, save_as, n_rows = (
        options.pop(name) for name in ("job", "data_dir", "save_as", "show")
    )
    settings = Settings(**options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridform").setLevel(logging.INFO)

    spark = build_session(f"gridform {job}")
    result_df = JOBS[job](spark, data_dir, settings)
    if save_as:
        table = StoredTable(spark, save_as)
        table.replace(result_df)
        result_df = table.read()
    result_df.show(n_rows, truncate=False)


if __name__ == "__main__":
    main()
