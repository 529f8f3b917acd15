"""Command-line interface with one subcommand per job, for use by a scheduler. Exits with 3 if a batch was rejected."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokenwharf.analytics import activity, balances, estimates, patterns, similarity
from tokenwharf.audits import feed, losses, target_state
from tokenwharf.config import read_site
from tokenwharf.functions.days import date_literal
from tokenwharf.graph import communities, components, pagerank, tracing
from tokenwharf.models import anomalies, forecast, segments, spam
from tokenwharf.operators import listings
from tokenwharf.plans import (
    catchup,
    lake_jobs,
    load,
    maintenance,
    mirror,
    runs,
    sync,
    widening,
)
from tokenwharf.plans.modes import LOAD_MODES
from tokenwharf.plans.site import Site, set_up
from tokenwharf.session import build_session
from tokenwharf.sources.lake import file_name
from tokenwharf.sources.storage import working_tables
from tokenwharf.streaming import late_match, live_tables, loaders
from tokenwharf.streaming.runner import StreamConfig

EXIT_REFUSED = 3

# Maps each report name to its function, followed by its input tables.
REPORTS: dict[str, tuple] = {
    "rejected_transfers": (losses.rejected_transfers, "transfers", "tokens"),
    "extract_funnel": (losses.extract_funnel, "transfers", "tokens"),
    "unknown_tokens": (losses.unknown_tokens, "transfers", "tokens"),
    "token_metadata_conflicts": (losses.metadata_conflicts, "transfers", "tokens"),
    "duplicate_log_keys": (feed.duplicate_log_keys, "transfers"),
    "block_consistency_audit": (feed.inconsistent_blocks, "transfers"),
    "source_column_profile": (feed.source_profile, "transfers", "tokens"),
    "daily_volume_alerts": (feed.volume_alerts, "transfers"),
    "audit_sample": (feed.daily_sample, "transfers"),
    "replace_dry_run": (target_state.dry_run, "staged", "target"),
    "replace_change_feed": (target_state.change_feed, "staged", "target"),
    "reconcile_source_target": (
        target_state.reconcile,
        "transfers",
        "tokens",
        "target",
    ),
    "target_coverage_gaps": (
        target_state.coverage_gaps,
        "transfers",
        "tokens",
        "target",
    ),
    "target_day_checksums": (target_state.day_checksums, "target"),
    "token_metadata_history": (listings.metadata_history, "tokens"),
    "enrich_as_of_block": (listings.enrich_as_of, "transfers", "tokens"),
    "scaled_amounts": (balances.scaled_amounts, "target"),
    "token_daily_activity": (activity.token_days, "transfers"),
    "top_tokens_per_day": (activity.top_tokens, "target"),
    "address_activity": (activity.address_profiles, "transfers"),
    "address_retention_cohorts": (activity.weekly_cohorts, "transfers"),
    "daily_balance_history": (balances.balance_history, "transfers"),
    "top_holders": (balances.top_holders, "transfers"),
    "token_holder_counts": (balances.holder_counts, "transfers"),
    "mint_burn_supply": (balances.supply_history, "transfers"),
    "transaction_swaps": (patterns.swaps, "transfers"),
    "round_trip_transfers": (patterns.round_trips, "transfers"),
    "airdrop_bursts": (patterns.airdrops, "transfers"),
    "approx_active_addresses": (estimates.active_addresses, "transfers"),
    "approx_value_quantiles": (estimates.value_quantiles, "transfers"),
    "approx_heavy_addresses": (estimates.heavy_addresses, "transfers"),
    "approx_similar_tokens": (similarity.similar_tokens, "transfers"),
    "address_components": (components.address_components, "transfers"),
    "address_pagerank": (pagerank.address_pagerank, "transfers"),
    "address_communities": (communities.address_communities, "transfers"),
    "trace_minted_funds": (tracing.trace_mints, "transfers"),
    "address_segments": (segments.address_segments, "transfers"),
    "token_volume_forecast": (forecast.backtest, "transfers"),
    "token_volume_outlook": (forecast.coming_week, "transfers"),
    "unusual_transfer_scores": (anomalies.transfer_scores, "transfers"),
}

# Reports that depend on all earlier days. Those with a date column are computed over the full history and then
# filtered to the requested range; those without one do not accept `first_day`.
CUMULATIVE_REPORTS: dict[str, str | None] = {
    **dict.fromkeys(
        ["daily_balance_history", "token_holder_counts", "mint_burn_supply"],
        "block_date",
    ),
    **dict.fromkeys(["daily_volume_alerts", "approx_active_addresses"], "block_date"),
    "address_retention_cohorts": "first_week",
    **dict.fromkeys(
        [
            "top_holders",
            "trace_minted_funds",
            "token_volume_forecast",
            "token_volume_outlook",
        ]
    ),
}

STREAMS: dict[str, Callable] = {
    "ingest": loaders.start_ingest,
    "lake_loader": loaders.start_lake_loader,
    "tokens": live_tables.CurrentTokens,
    "late_match": late_match.LateMetadataJoin,
    "quality": live_tables.QualityCounts,
    "forks": live_tables.ForkDetector,
    "windows": live_tables.TokenWindows,
    "balances": live_tables.Balances,
}

_OPTIONS = {
    "ds": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the run's day, as yyyy-mm-dd",
    },
    "start_date": {
        "type": date.fromisoformat,
        "default": runs.HISTORY_START,
        "help": "default: %(default)s",
    },
    "first_day": {"type": date.fromisoformat, "help": "default: no bound"},
    "last_day": {"type": date.fromisoformat, "help": "default: no bound"},
    "days": {
        "type": lambda text: set(map(date.fromisoformat, text.split(","))),
        "help": "comma-separated",
    },
    "query_limit": {"type": int, "help": "take only the earliest rows, for a trial"},
    "retry_refused": {"action": "store_true", "help": "run refused days again"},
    "suffix": {"default": runs.BACKFILL, "help": "the run's day, or %(default)s"},
    "table": {"help": "default: the site's table"},
    "mode": {
        "choices": list(LOAD_MODES),
        "default": "timestamp",
        "help": "which stored rows give way",
    },
    "interval": {
        "help": "such as '1 minute'; without it, take what has arrived and stop"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tokenwharf").setLevel(logging.INFO)
    site = read_site(build_session(), options.pop("site"))
    # A session without a metastore starts with an empty catalog, so register the target table before every job.
    set_up(replace(site, connection=None))
    with working_tables(site.spark):
        job_result = options.pop("job")(site, **options)
    results = job_result if isinstance(job_result, list) else [job_result]
    return (
        EXIT_REFUSED
        if any(
            isinstance(result, load.LoadResult) and result.refused for result in results
        )
        else 0
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tokenwharf", description=__doc__)
    parser.add_argument(
        "--site", required=True, help="the TOML file that describes the site"
    )
    add_command = _make_command_adder(parser, "command")
    add_command("setup", set_up)
    add_command("daily", runs.run_daily, "ds", "query_limit")
    add_command("backfill", runs.run_backfill, "start_date", "ds", "query_limit")
    add_command("bootstrap", runs.bootstrap, "start_date", "ds", "query_limit")
    add_command("stage", runs.stage, "suffix", "first_day", "last_day", "query_limit")
    add_command("stage-salvage", runs.stage_salvage)
    add_command("export", runs.export, "suffix")
    add_command("announce", announce, "suffix")
    add_command("load", load_file, "suffix", "table", "mode")
    add_command("resume", runs.resume, "suffix")
    add_command("catchup", catchup.catch_up, "retry_refused")
    add_command("load-history", sync.load_history)
    add_command("load-increment", sync.load_increment)
    add_command("load-missing-blocks", sync.load_missing_blocks)
    add_command("reload-changed", sync.reload_changed)
    add_command("rebuild", lake_jobs.rebuild_target)
    add_command("validate-lake", lake_jobs.validate_records)
    add_command("lake-lineage", lake_jobs.trace_files)
    add_command("lake-retention", lake_jobs.purge_loaded_files)
    add_command("compact", maintenance.compact, "days")
    add_command("refresh-metadata", maintenance.refresh_metadata, "days")
    add_command("repair-placeholders", maintenance.repair_placeholders)
    add_command("roll-back-orphans", maintenance.roll_back_orphans)
    add_command("widen", widening.widen_target)
    add_command("sync-database", mirror.sync_database, "days")
    add_command("train-spam", train_spam)
    add_command("score-spam", score_spam)

    add_report = _make_command_adder(add_command("report", write_report), "report")
    for name, (report_fn, *inputs) in REPORTS.items():
        date_options = (
            ["last_day"]
            if name in CUMULATIVE_REPORTS and not CUMULATIVE_REPORTS[name]
            else ["first_day", "last_day"]
        )
        options = (
            ["suffix"]
            if "staged" in inputs
            else [] if inputs == ["tokens"] else date_options
        )
        add_report(
            name, partial(write_report, name=name), *options, help_source=report_fn
        )
    add_stream = _make_command_adder(add_command("stream", run_stream), "stream")
    for name, stream_factory in STREAMS.items():
        add_stream(
            name, partial(run_stream, name=name), "interval", help_source=stream_factory
        )
    return parser


def _make_command_adder(
    parser: argparse.ArgumentParser, kind: str
) -> Callable[..., argparse.ArgumentParser]:
    """Return a function that adds a subcommand to the parser, using the first line of a docstring as help text."""
    subparsers = parser.add_subparsers(required=True, metavar=kind)

    def add_command(
        name: str, job: Callable, *options: str, help_source: object = None
    ) -> argparse.ArgumentParser:
        summary = ((help_source or job).__doc__ or name).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument("--" + option.replace("_", "-"), **_OPTIONS[option])
        return subparser

    return add_command


def announce(site: Site, suffix: str) -> None:
    """Register a CSV file written by another producer in the lake's file listing."""
    site.lake.announce([file_name(suffix)])


def load_file(site: Site, suffix: str, table: str | None, mode: str) -> load.LoadResult:
    """Load one lake file, replacing rows by timestamp unless another mode is specified."""
    return load.load_file(site, suffix, table, LOAD_MODES[mode])


def train_spam(site: Site) -> DataFrame:
    """Train and save the spam model, and write every token's score to the `spam_scores` report."""
    tables = site.tables
    training_result = spam.train(
        tables.transfers(), tables.tokens(), tables.labels(), site.folder("models/spam")
    )
    return site.reports.write("spam_scores", training_result.scores)


def score_spam(site: Site) -> DataFrame:
    """Score all listed tokens with the saved spam model, and write the results to the `spam_scores` report."""
    scores_df = spam.score(
        site.tables.transfers(), site.tables.tokens(), site.folder("models/spam")
    )
    return site.reports.write("spam_scores", scores_df)


def write_report(
    site: Site,
    name: str,
    suffix: str = runs.BACKFILL,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run an audit or analysis on the site's live tables, optionally for a date range, and save it as a report."""
    if first_day and name in CUMULATIVE_REPORTS and not CUMULATIVE_REPORTS[name]:
        raise ValueError(f"{name} rests on all history, and takes no first day")
    readers = {
        "transfers": lambda: site.tables.transfers(
            None if name in CUMULATIVE_REPORTS else first_day, last_day
        ),
        "tokens": site.tables.tokens,
        "target": lambda: site.target.read_between(first_day, last_day),
        "staged": lambda: site.staging.read(suffix),
    }
    report_fn, *inputs = REPORTS[name]
    report_df = report_fn(*[readers[table]() for table in inputs])
    if first_day and name in CUMULATIVE_REPORTS:
        report_df = report_df.filter(
            report_df[CUMULATIVE_REPORTS[name]] >= date_literal(first_day)
        )
    return site.reports.write(name, report_df)


def run_stream(site: Site, name: str, interval: str | None) -> None:
    """Start or resume a streaming query, storing its data under `streams`."""
    _start_stream(site, name, StreamConfig(interval)).awaitTermination()


def _start_stream(site: Site, name: str, config: StreamConfig) -> StreamingQuery:
    base_dir = site.folder(f"streams/{name}")
    read_stream = site.tables.stream
    match name:
        case "ingest":
            return loaders.start_ingest(site, read_stream("token_transfers"), config)
        case "lake_loader":
            return loaders.start_lake_loader(site, site.lake, config)
        case "tokens":
            return live_tables.CurrentTokens(base_dir).start(
                read_stream("tokens"), config
            )
        case "late_match":
            return late_match.LateMetadataJoin(base_dir).start(
                read_stream("token_transfers"), read_stream("tokens"), config
            )
        case "quality":
            return live_tables.QualityCounts(base_dir).start(
                read_stream("token_transfers"), site.tables.tokens, config
            )
        case _:
            return STREAMS[name](base_dir).start(read_stream("token_transfers"), config)
