"""Command-line interface with one subcommand per job."""

import argparse
import json
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reeltally.errors import InputError
from reeltally.jobs import (
    books,
    daily_metrics,
    extract,
    ledger,
    report,
    summaries,
    validation,
)
from reeltally.jobs.accounts import AccountHistory
from reeltally.jobs.arrivals import filter_arrived_before
from reeltally.jobs.history import PayerHistory
from reeltally.jobs.releases import release_report, get_releases, get_restatements
from reeltally.jobs.revisions import (
    kpi_revisions,
    read_released_kpis,
    restate_stale_reports,
    find_stale_kpis,
)
from reeltally.operators.report.audit import AuditThresholds
from reeltally.operators.report.headline import PayerSummaries
from reeltally.operators.report.message import report_message
from reeltally.operators.viewing.turnover import (
    estimate_genre_turnover,
    estimate_turnover_between,
)
from reeltally.registry import QUERIES, run_query
from reeltally.settings import DateRange, Settings, parse_day
from reeltally.sinks.store import DEFAULT_USER_BUCKETS, Store
from reeltally.sources.database import DatabaseSource
from reeltally.sources.files import FileSource
from reeltally.sources.schemas import SCHEMAS
from reeltally.sources.tables import Source, Tables
from reeltally.streaming import activation, billing, payers, renewals, viewing

_STREAM_JOBS = {
    job.table: job
    for job in (
        billing.DailyBilling,
        billing.TrialConversion,
        activation.TrialActivation,
        billing.NewPayerShare,
        billing.CohortRetention,
        renewals.MissedRenewals,
        viewing.DailyEngagement,
        viewing.PlaybackIngest,
        viewing.ViewingSessions,
    )
}
_MAX_DISPLAY_ROWS = 100


@dataclass(frozen=True)
class _RunContext:
    arguments: argparse.Namespace
    tables: Tables
    store: Store
    settings: Settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(
            as_of=args.as_of,
            price=args.price,
            cohorts=args.cohorts,
            horizon=args.horizon,
            playback_cutoff=args.playback_cutoff,
        )
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"reeltally {args.command}").getOrCreate()
    try:
        store = Store(spark, args.target, args.user_buckets)
        args.job(_RunContext(args, Tables(spark, _build_source(args)), store, settings))
    except InputError as error:
        print(f"reeltally: {error}", file=sys.stderr)
        return 1
    return 0


def _report(run: _RunContext) -> None:
    """Publish the KPIs, message and charts of a run date, and print the message."""
    tables, labels, payer_summaries = _load_report_inputs(run)
    report.run_daily_report(tables, run.store, run.settings, labels, payer_summaries)
    _print_message(run.store, run.settings.as_of)


def _release(run: _RunContext) -> None:
    """Audit a run date's report and release it whole; print its message and what it restates."""
    releases = get_releases(run.store, run.settings.as_of)
    if run.arguments.reinstate is None:
        thresholds = _get_audit_limits(run)
        tables, labels, payer_summaries = _load_report_inputs(run)
        release = release_report(
            tables, run.store, run.settings, labels, payer_summaries, thresholds
        )
    else:
        release = releases.reinstate(run.arguments.reinstate)
    print(f"release {release.number}")
    _print_message(releases.open(release.number), run.settings.as_of)
    if release.number > 1:
        restatements = get_restatements(run.store, run.settings.as_of, release.number)
        _show(restatements.orderBy("section", "series", "day"))


def _releases(run: _RunContext) -> None:
    """List the releases of a run date, each with the folder that holds its tables."""
    releases = get_releases(run.store, run.settings.as_of)
    for number in releases.numbers():
        print(number, releases.manifest(number).released_at, releases.open(number).root)


def _released(run: _RunContext) -> None:
    """Print the released KPIs of a range of run dates, now or as they stood at an earlier time."""
    run_dates = DateRange(run.arguments.first, run.arguments.last)
    _show(
        read_released_kpis(run.store, run_dates, run.arguments.seen_at).orderBy(
            "as_of", "ordinal"
        )
    )


def _restate(run: _RunContext) -> None:
    """Release again the run dates of a range whose KPIs have changed, and print what has moved."""
    run_dates = DateRange(run.arguments.first, run.arguments.last)
    if run.arguments.dry_run:
        _show(
            find_stale_kpis(run.tables, run.store, run_dates).orderBy("as_of", "metric")
        )
        return
    new_releases = restate_stale_reports(
        run.tables, run.store, run_dates, _load_labels(run), _get_audit_limits(run)
    )
    for run_date, release in new_releases.items():
        print(f"{run_date}: release {release.number}")
    _show(
        kpi_revisions(run.store, run_dates)
        .filter("restatements > 0")
        .orderBy("as_of", "metric")
    )


def _get_audit_limits(run: _RunContext) -> AuditThresholds | None:
    args = run.arguments
    return None if args.unaudited else AuditThresholds(args.min_share, args.max_loss)


def _load_labels(run: _RunContext) -> dict[str, str] | None:
    labels_path = run.arguments.labels
    return json.loads(labels_path.read_text(encoding="utf-8")) if labels_path else None


def _load_report_inputs(
    run: _RunContext,
) -> tuple[Tables, dict[str, str] | None, PayerSummaries | None]:
    tables = run.tables
    labels = _load_labels(run)
    payer_summaries = None
    if run.arguments.without_late_rows:
        tables = filter_arrived_before(tables, run.settings.midnight)
    if run.arguments.incremental:
        payer_summaries = payers.refresh_payer_summaries(tables, run.store)
    if run.arguments.from_history:
        payer_summaries = PayerHistory(run.store).summaries()
    return tables, labels, payer_summaries


def _print_message(store: Store, as_of: date) -> None:
    print(report_message(report.read_message_lines(store, as_of)).first().message)


def _reconcile(run: _RunContext) -> None:
    """Publish a run date from one read of the source, and print each KPI beside its chart point."""
    _show(report.run_reconciled_report(run.tables, run.store, run.settings))


def _backfill(run: _RunContext) -> None:
    """Publish the KPIs of every run date in a range that the target lacks."""
    run_dates = DateRange(run.arguments.first, run.arguments.last)
    backfilled_dates = report.backfill_kpis(
        run.tables, run.store, run.settings, run_dates
    )
    print(f"published {len(backfilled_dates)} of {run_dates.length} run dates")


def _extract(run: _RunContext) -> None:
    """Copy the five inputs to the target and print the counts of each column."""
    extract.extract_sources(run.tables, run.store, run.settings.playback_cutoff)
    _show(extract.profile_extracts(run.store))


def _validate(run: _RunContext) -> None:
    """Quarantine the rows that fail a check and print the counts of each check."""
    _show(validation.validate_sources(run.tables, run.store))


def _refresh(run: _RunContext) -> None:
    """Merge new and late rows into the table of daily figures."""
    tables = run.tables.needing("recorded_at")
    settings = run.settings
    daily_metrics.refresh_daily_metrics(
        tables.payments, tables.activity, run.store, settings.price, [settings.midnight]
    )


def _merge(run: _RunContext) -> None:
    """Upsert new and late payments rows into the ledger."""
    payments = run.tables.needing("recorded_at").payments
    ledger.merge_payments(payments, run.store, [run.settings.midnight])


def _close(run: _RunContext) -> None:
    """Close the billing books, entering late and corrected payments as adjustments."""
    payments = run.tables.needing("recorded_at").payments
    _show(books.close_books(payments, run.store, run.settings, run.arguments.since))


def _matrix(run: _RunContext) -> None:
    """Store the retention table with one column per payment month, and print it."""
    matrix = summaries.publish_retention_matrix(
        run.tables.users, run.tables.payments, run.store
    )
    _show(matrix.orderBy("cohort"))


def _sketches(run: _RunContext) -> None:
    """Store sketches of each day's viewers, for counting audiences and for comparing them."""
    summaries.publish_viewer_sketches(
        run.tables.activity, run.store, run.arguments.since
    )
    summaries.publish_audience_sketches(
        run.tables.activity, run.store, run.arguments.since
    )


def _turnover(run: _RunContext) -> None:
    """Print the viewers kept, won and lost between two ranges of days, from the stored sketches."""
    date_ranges = DateRange(*run.arguments.period), DateRange(*run.arguments.earlier)
    _show(
        estimate_turnover_between(
            summaries.read_audience_sketches(run.store), *date_ranges
        )
    )


def _genres(run: _RunContext) -> None:
    """Store sketches of each genre's daily viewers, and print how they move from month to month."""
    tables = run.tables.needing("genre")
    since = run.arguments.since
    sketches = summaries.publish_genre_sketches(
        tables.activity, tables.titles, run.store, since
    )
    _show(
        estimate_genre_turnover(sketches).orderBy(
            "month", "genre", ascending=[False, True]
        )
    )


def _history(run: _RunContext) -> None:
    """Store the sign-ups and payment days in buckets by user."""
    PayerHistory(run.store).refresh(
        run.tables.users, run.tables.payments, run.arguments.since
    )


def _accounts(run: _RunContext) -> None:
    """Store the payer history, and each user's viewing days in the same buckets."""
    tables, since = run.tables, run.arguments.since
    AccountHistory(run.store).refresh(
        tables.users, tables.payments, tables.activity, since
    )


def _account(run: _RunContext) -> None:
    """Print what one user paid and watched in each month, from one bucket of the stored tables."""
    months = AccountHistory(run.store).months()
    _show(months.filter(months.user_id == run.arguments.user_id).orderBy("month"))


def _stream(run: _RunContext) -> None:
    """Keep a table current from the files that land in the source."""
    job = _STREAM_JOBS[run.arguments.name](run.tables, run.store, run.settings)
    job.start(every=run.arguments.every).awaitTermination()


def _query(run: _RunContext) -> None:
    """Store the result of a named query as queries/NAME and print its first rows."""
    result = run_query(
        run.arguments.name, run.tables.spark, run.tables.source, run.settings
    )
    _show(run.store.replace_and_read(f"queries/{run.arguments.name}", result))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_source(args: argparse.Namespace) -> Source:
    """Build a file or JDBC source from the CLI arguments.

    Credentials are read only from the environment to keep them out of process listings.
    """
    table_names = dict(args.table)
    if not args.source.startswith("jdbc:"):
        return FileSource(args.source, args.format, table_names)
    user = os.getenv("REELTALLY_DB_USER")
    password = os.getenv("REELTALLY_DB_PASSWORD")
    return DatabaseSource(args.source, user, password, table_names, args.connections)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally",
        description="KPIs and analytics for a subscription video service.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[[_RunContext], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_shared_options(subparser)
        return subparser

    _add_report_options(add_command("report", _report))
    release_parser = add_command("release", _release)
    _add_report_options(release_parser)
    release_parser.add_argument(
        "--reinstate",
        type=int,
        metavar="NUMBER",
        help="release an earlier release again instead",
    )
    _add_audit_options(release_parser)
    add_command("releases", _releases)
    released_parser = add_command("released", _released)
    released_parser.add_argument(
        "--seen-at", type=datetime.fromisoformat, help="ISO timestamp"
    )
    restate_parser = add_command("restate", _restate)
    restate_parser.add_argument(
        "--dry-run", action="store_true", help="only print the stale KPIs"
    )
    _add_labels_option(restate_parser)
    _add_audit_options(restate_parser)
    add_command("reconcile", _reconcile)
    for range_parser in (
        released_parser,
        restate_parser,
        add_command("backfill", _backfill),
    ):
        range_parser.add_argument(
            "first", type=_parse_day_arg, help="first run date, YYYY-MM-DD"
        )
        range_parser.add_argument(
            "last", type=_parse_day_arg, help="last run date, YYYY-MM-DD"
        )
    add_command("extract", _extract)
    add_command("validate", _validate)
    add_command("refresh", _refresh)
    add_command("merge", _merge)
    add_command("close", _close).add_argument(
        "--since",
        type=_parse_day_arg,
        help="close this day's month and later ones (default: all open ones)",
    )
    add_command("matrix", _matrix)
    for incremental_parser in (
        add_command("sketches", _sketches),
        add_command("genres", _genres),
        add_command("history", _history),
        add_command("accounts", _accounts),
    ):
        incremental_parser.add_argument(
            "--since",
            type=_parse_day_arg,
            default=date.min,
            help="renew only from this day's month on",
        )
    add_command("account", _account).add_argument("user_id", type=int)
    turnover_parser = add_command("turnover", _turnover)
    for option in ("--period", "--earlier"):
        turnover_parser.add_argument(
            option,
            type=_parse_day_arg,
            nargs=2,
            required=True,
            metavar=("FIRST", "LAST"),
        )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=sorted(_STREAM_JOBS))
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    add_command("query", _query).add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def _add_audit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--unaudited", action="store_true", help="release whatever the numbers"
    )
    for option, default, description in (
        (
            "--min-share",
            AuditThresholds.min_share,
            "of the median day that the report day must reach",
        ),
        (
            "--max-loss",
            AuditThresholds.max_loss,
            "of a released count that may go missing",
        ),
    ):
        help_text = f"share {description} (default: {default})"
        parser.add_argument(option, type=float, default=default, help=help_text)


def _add_labels_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--labels", type=Path, help="JSON file that maps metric names to labels"
    )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    _add_labels_option(parser)
    history_group = parser.add_mutually_exclusive_group()
    for option, help_text in (
        ("--without-late-rows", "use only rows recorded before --as-of"),
        ("--incremental", "keep payer summaries instead of rereading all"),
        (
            "--from-history",
            "take cohorts and first payment days from the stored payer history",
        ),
    ):
        history_group.add_argument(option, action="store_true", help=help_text)


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    location_options = {
        "source": "folder of tables or JDBC URL",
        "target": "output folder",
    }
    for option, description in location_options.items():
        env_var = f"REELTALLY_{option.upper()}"
        parser.add_argument(
            f"--{option}",
            default=os.getenv(env_var),
            required=not os.getenv(env_var),
            help=f"{description} (default: ${env_var})",
        )
    parser.add_argument(
        "--table",
        type=_parse_table_mapping,
        action="append",
        default=[],
        metavar="INPUT=NAME",
        help="the source's name for an input table; may be repeated",
    )
    parser.add_argument(
        "--user-buckets",
        type=int,
        help=f"parts of tables kept by user, fixed once used (default: {DEFAULT_USER_BUCKETS})",
    )
    for option, arg_type, default, description in (
        ("--format", str, FileSource.file_format, "table files are parquet or orc"),
        (
            "--connections",
            int,
            DatabaseSource.connections,
            "parallel reads of a database table",
        ),
        ("--as-of", _parse_day_arg, date.today(), "run date, YYYY-MM-DD"),
        ("--price", int, Settings.price, "what one charge is worth"),
        ("--cohorts", int, Settings.cohorts, "cohorts averaged for lifetime revenue"),
        ("--horizon", int, Settings.horizon, "months summed for a cohort's lifetime"),
        (
            "--playback-cutoff",
            datetime.fromisoformat,
            Settings.playback_cutoff,
            "ISO timestamp",
        ),
    ):
        help_text = f"{description} (default: {default})"
        parser.add_argument(option, type=arg_type, default=default, help=help_text)


def _parse_day_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_table_mapping(text: str) -> tuple[str, str]:
    table, _, source_name = text.partition("=")
    if table not in SCHEMAS or not source_name:
        raise argparse.ArgumentTypeError(
            f"expected INPUT=NAME with an input of {list(SCHEMAS)}"
        )
    return table, source_name
