"""Run the stages of a live election, or a named plan over a recorded one."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import __version__, schemas
from tallyhouse.election import Election, Settings
from tallyhouse.jobs.snapshot import compute_control_totals, copy_store
from tallyhouse.plans.catalog import get_all_plans, writes_output
from tallyhouse.session import build_session

_MAX_DISPLAY_ROWS = 100
_OPTIONS = {
    "config": "TOML file with the election's settings",
    "candidates": "Parquet profile responses for the candidates",
    "voters": "Parquet profile responses for the voters",
    "load": "name of this delivery; a name that was used before adds nothing",
    "landing": "folder in which JSON Lines files of profile responses land",
    "ballots": "folder in which Parquet files of cast ballots land",
    "statement": "a query, such as: SELECT * FROM votes",
    "name": "name under which the statement keeps its progress and its result",
    "save": f"new Parquet folder for the whole result; else {_MAX_DISPLAY_ROWS} rows are shown",
    "target": "TOML file whose store is replaced by the copy",
    "data": "folder of the recorded election",
}


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_election(config: str) -> Election:
    settings = Settings(**tomllib.loads(Path(config).read_text(encoding="utf-8")))
    if not settings.home:
        raise SystemExit(
            f"{config} must set home, the folder from which a later run resumes"
        )
    return Election(_spark(), settings)


def _read_parquet(path: str, schema: StructType) -> DataFrame:
    return _spark().read.schema(schema).parquet(path)


def _show_or_save(rows: DataFrame, save: str | None = None) -> None:
    if save:
        rows.write.parquet(save)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def seed(config: str, candidates: str) -> None:
    """Create the tables, and load the candidates unless there are some."""
    _load_election(config).seed_candidates(
        _read_parquet(candidates, schemas.CANDIDATE_RESPONSE)
    )


def register(config: str, voters: str, load: str) -> None:
    """Register and publish one delivery of voters."""
    _load_election(config).register_voters(
        _read_parquet(voters, schemas.RESPONSE), load
    )


def watch(config: str, landing: str) -> None:
    """Register and publish voters as their responses land."""
    election = _load_election(config)
    election.stream(lambda: election.start_registration(landing))


def intake(config: str) -> None:
    """Record and publish one vote for each voter on the voters topic."""
    election = _load_election(config)
    election.stream(election.start_intake)


def admit(config: str, ballots: str) -> None:
    """Record and publish each voter's first cast ballot, in place of intake."""
    election = _load_election(config)
    election.stream(lambda: election.start_ballot_intake(ballots))


def tally(config: str) -> None:
    """Publish the running totals per candidate and per voter gender."""
    election = _load_election(config)
    election.stream(election.start_tallies)


def index(config: str) -> None:
    """Put the published candidate totals into the document index."""
    election = _load_election(config)
    election.stream(election.start_indexing)


def run(config: str, candidates: str, voters: str, load: str) -> None:
    """Run seed, register, intake, tally and index."""
    fetched = _read_parquet(candidates, schemas.CANDIDATE_RESPONSE), _read_parquet(
        voters, schemas.RESPONSE
    )
    _load_election(config).run(*fetched, load)


def count(config: str, ballots: str) -> None:
    """Run admit, tally and index."""
    _load_election(config).count_ballots(ballots)


def standings(config: str) -> None:
    """Show the current total of each candidate."""
    _show_or_save(_load_election(config).standings())


def sql(config: str, statement: str, save: str | None) -> None:
    """Run SQL over the tables and the decoded topics as they are now."""
    _load_election(config).create_views()
    _show_or_save(_spark().sql(statement), save)


def follow(config: str, name: str, statement: str, view: str) -> None:
    """Keep an aggregate over the live votes; sql shows its changes as live_<name>."""
    election = _load_election(config)
    election.stream(lambda: election.start_sql(name, view, statement))


def republish(config: str, load: str) -> None:
    """Publish the ledger's votes that the votes topic lacks."""
    _load_election(config).republish_missing_votes(load)


def compact(config: str) -> None:
    """Merge the small files that streams leave in the stored tables. Stop the streams first."""
    _load_election(config).store.compact()


def snapshot(config: str, target: str) -> None:
    """Copy the three stored tables into another store, and verify the copy."""
    copy = _load_election(target).store
    copy_store(_spark(), _load_election(config).store, copy)
    _show_or_save(compute_control_totals(copy))


def plans() -> None:
    """List the plans."""
    for name, function in get_all_plans().items():
        print(f"{name:34} {_docstring_summary(function)}")


def plan(name: str, data: str, out: str | None, save: str | None) -> None:
    """Run a plan over a recorded election."""
    function = get_all_plans()[name]
    result = (
        function(_spark(), data, out)
        if writes_output(function)
        else function(_spark(), data)
    )
    _show_or_save(result, save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[..., None], *options: str) -> argparse.ArgumentParser:
        own = commands.add_parser(command.__name__, help=_docstring_summary(command))
        for option in options:
            own.add_argument(f"--{option}", required=True, help=_OPTIONS[option])
        own.set_defaults(command=command)
        return own

    add(seed, "config", "candidates")
    add(register, "config", "voters", "load")
    add(watch, "config", "landing")
    add(intake, "config")
    add(admit, "config", "ballots")
    add(tally, "config")
    add(index, "config")
    add(run, "config", "candidates", "voters", "load")
    add(count, "config", "ballots")
    add(standings, "config")
    add(sql, "config", "statement").add_argument("--save", help=_OPTIONS["save"])
    live = add(follow, "config", "name", "statement")
    live.add_argument(
        "--view", default="live_votes", help="what the statement calls the votes"
    )
    add(republish, "config", "load")
    add(compact, "config")
    add(snapshot, "config", "target")
    add(plans)
    one_plan = add(plan, "data")
    one_plan.add_argument(
        "name", choices=get_all_plans(), metavar="name", help="see: plans"
    )
    one_plan.add_argument(
        "--out", help="folder for the plan's tables; a rerun resumes there"
    )
    one_plan.add_argument("--save", help=_OPTIONS["save"])
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments``, or else the command line, names."""
    options = vars(_build_parser().parse_args(arguments))
    options.pop("command")(**options)
