"""The command line. Every command exits with 0 on success and 1 on any failure or finding."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from epimart import commands
from epimart.errors import CheckFailedError, JobError
from epimart.functions.dates import WeekCalendar
from epimart.named_queries import named_queries
from epimart.plans.daily import DEFAULT_RETRIES, DEFAULT_RETRY_DELAY
from epimart.session import build_session

log = logging.getLogger(__name__)

_OPTIONS = {
    "--lake": {"help": "folder in which the jobs keep their files"},
    "--data": {"help": "folder of the input tables"},
    "--files": {"help": "folder of plain files, with a subfolder per feed"},
    "--samples": {"help": "folder with flu_weekly*.csv and hospital_daily*.csv"},
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
    "--feed": {"choices": commands.FEEDS_BY_CODE, "help": "one feed only"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day whose responses to take",
    },
    "--calendar": {
        "choices": WeekCalendar.__members__,
        "default": WeekCalendar.ISO.name,
        "help": "how epiweeks are numbered",
    },
    "--regions": {
        "nargs": "+",
        "metavar": "CODE",
        "help": "curate only these weekly regions",
    },
    "--first-week": {
        "type": int,
        "metavar": "YYYYWW",
        "help": "curate no earlier epiweek",
    },
    "--last-week": {
        "type": int,
        "metavar": "YYYYWW",
        "help": "curate no later epiweek",
    },
    "--row-limit": {
        "type": int,
        "help": "curate only so many of the newest hospital rows",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted CSV values",
    },
    "--date-layouts": {
        "nargs": "+",
        "default": (),
        "help": "further layouts such as MM/DD/YYYY",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "load even if that empties a fact table",
    },
    "--warehouse": {"action": "store_true", "help": "include the warehouse"},
    "--prefix": {"default": "", "help": "prefix of the warehouse's namespaces"},
    "--merge": {
        "action": "store_true",
        "help": "upsert the facts instead of reloading them",
    },
    "--retries": {
        "type": int,
        "default": DEFAULT_RETRIES,
        "help": "further attempts at a stage",
    },
    "--retry-delay": {
        "type": float,
        "default": DEFAULT_RETRY_DELAY.total_seconds(),
        "help": "seconds between attempts",
    },
    "--every": {
        "help": "keep running, with a batch at an interval such as '5 minutes'"
    },
}
_CURATION_OPTIONS = "--calendar --regions --first-week --last-week --row-limit"


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="epimart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, needs: str = "", takes: str = "", one_of: str = ""
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for option in needs.split():
            sub.add_argument(option, required=True, **_OPTIONS[option])
        if one_of:
            group = sub.add_mutually_exclusive_group(required=True)
            for option in one_of.split():
                group.add_argument(option, **_OPTIONS[option])
        for option in takes.split():
            sub.add_argument(option, **_OPTIONS[option])
        return sub

    add(
        commands.ingest,
        needs="--lake",
        one_of="--data --files",
        takes="--feed --run-date",
    )
    add(
        commands.curate,
        needs="--lake",
        takes=f"--data --files --multi-line --feed {_CURATION_OPTIONS}",
    )
    add(commands.validate, one_of="--lake --data")
    add(commands.load, needs="--lake", takes="--data --merge --allow-empty --prefix")
    add(commands.smoke_test, one_of="--lake --data", takes="--warehouse --prefix")
    add(
        commands.refresh,
        needs="--lake --data",
        takes=f"--warehouse --prefix {_CURATION_OPTIONS}",
    )
    add(commands.backfill, needs="--lake --data", takes=f"--prefix {_CURATION_OPTIONS}")
    add(
        commands.daily,
        needs="--lake --data --run-date",
        takes=f"--retries --retry-delay --prefix {_CURATION_OPTIONS}",
    )
    add(commands.publish, one_of="--lake --data")
    add(commands.repair_epiweeks, needs="--lake", takes="--prefix")
    add(commands.repair_facts, needs="--lake", takes="--prefix")
    add(commands.recover, needs="--lake --data", takes="--date-layouts")
    add(commands.audit, needs="--lake --data", takes="--feed")
    add(commands.merge_history, needs="--lake --data")
    add(commands.use_samples, needs="--lake", takes="--samples")
    stream = add(
        commands.stream, needs="--lake --data", takes="--every --calendar --prefix"
    )
    stream.add_argument("name", choices=commands.STREAMS)
    sql = add(commands.sql, needs="--lake", takes="--output --prefix")
    sql.add_argument("statement")
    query = add(commands.query, needs="--data", takes="--output")
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit code."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("epimart").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except CheckFailedError as error:
        print("FAILED:", *error.findings, sep="\n  ", file=sys.stderr)
    except JobError as error:
        print(f"FAILED: {error}", file=sys.stderr)
    except Exception:
        log.exception("the command stopped unexpectedly")
    else:
        return 0
    return 1
