"""Run call audit jobs from the command line."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from callaudit.models.speech import Transcriber
from callaudit.operators.accounts import get_stage_statuses
from callaudit.operators.redaction import Redactor
from callaudit.operators.report import sort_report
from callaudit.plans import audit, ingest, maintenance, report, rubric, verdicts
from callaudit.plans.run import Run
from callaudit.queries.catalog import all_queries
from callaudit.schemas import CONTAINERS, TABLES
from callaudit.session import build_session
from callaudit.sources.file_tree import FileTree
from callaudit.sources.sheets import read_rubric_sheets, write_csv
from callaudit.sources.tables import Warehouse


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _run(options: Namespace) -> Run:
    warehouse = Warehouse(_get_session(), options.warehouse, options.seed).create()
    files = FileTree(warehouse, *options.folders) if options.folders else None
    return Run(
        warehouse,
        options.run_time,
        files,
        options.accounts,
        options.periods,
        options.require_settings,
    )


def _upload_rubric(options: Namespace) -> None:
    """Load new questions from a folder of rubric sheets."""
    upload = rubric.upload_rubric(
        _run(options),
        read_rubric_sheets(_get_session(), options.sheets, options.format),
    )
    upload.rows.groupBy("outcome", "reason").count().show(truncate=False)
    upload.latest_tags.show(truncate=False)


def _register_prompts(options: Namespace) -> None:
    """Validate, store and archive pending prompt files."""
    rubric.register_prompts(_run(options)).groupBy("outcome").count().show()


def _transcribe(options: Namespace) -> None:
    """Transcribe pending recordings and write their transcripts to the landing zone."""
    run = _run(options)
    transcriber = Transcriber(options.recognizer, options.locale, options.custom_model)
    ingest.transcribe_recordings(
        run, transcriber, options.path, options.retry_failed
    ).groupBy("status").count().show()
    ingest.land_transcripts(run)


def _audit(options: Namespace) -> int:
    """Run the audit pipeline from pending transcripts to verdicts. Exits with 1 if any call failed."""
    run = _run(options)
    redactor = Redactor(
        run.read("pii_terms"),
        accounts=run.read("accounts") if options.account_policies else None,
    )
    outcome = audit.audit_calls(run, options.evaluator, redactor, options.waves)
    print(
        f"{outcome.verdicts.count()} verdicts at {run.time.isoformat()}; failures: {outcome.failures or 'none'}"
    )
    if run.require_settings:
        disabled_stages = get_stage_statuses(run.served(run.read("accounts"))).filter(
            "status = 'disabled'"
        )
        for account in disabled_stages.orderBy("account_id").collect():
            print(
                f"Account {account.account_id} stopped at {account.component_name}, which it has not enabled"
            )
    if options.stage_report:
        write_csv(audit.stage_report(run, outcome), options.stage_report)
    return int(outcome.has_failed)


def _store_verdicts(options: Namespace) -> None:
    """Parse the delivered model responses into verdicts."""
    verdicts.store_verdicts(_run(options), options.retry_quarantined).groupBy(
        "change"
    ).count().show()


def _report(options: Namespace) -> None:
    """Refresh the stored report."""
    published = report.publish_report(
        _run(options), options.from_period, options.min_results
    )
    if options.export:
        write_csv(sort_report(published), options.export)
    print(f"{published.count()} rows in the report")


def _compact(options: Namespace) -> None:
    """Compact one month of scripts to a single row per call."""
    maintenance.compact_scripts(_run(options).warehouse, options.period)


def _unused_folders(options: Namespace) -> None:
    """List folders that are no longer referenced by any table."""
    warehouse = _run(options).warehouse
    for name in TABLES:
        for folder in warehouse[name].unused_folders():
            print(folder)


def _released_files(options: Namespace) -> None:
    """Write the paths of landing files that are archived and safe to delete to text files in a new folder."""
    if not options.folders:
        raise SystemExit("released-files needs --folders")
    files = _run(options).files
    reduce(DataFrame.union, map(files.released, CONTAINERS)).select(
        "location"
    ).write.text(options.output)


def _queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _query(options: Namespace) -> None:
    """Run a built-in query on a snapshot of the tables."""
    result = all_queries()[options.name](_get_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    job_parser = ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    job_parser.add_argument(
        "--seed", help="a folder of <table>.parquet data that the tables start from"
    )
    job_parser.add_argument(
        "--folders",
        nargs=2,
        metavar=("LANDING", "ARCHIVE"),
        help="use files instead of the landing table",
    )
    job_parser.add_argument(
        "--accounts", help="comma-separated account names; all by default"
    )
    job_parser.add_argument(
        "--periods",
        nargs="+",
        metavar="YYYYMM",
        help="work only on the stored calls of these months",
    )
    job_parser.add_argument(
        "--require-settings",
        action="store_true",
        help="stop each account at its first disabled stage",
    )
    job_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time with zone; repeat it to resume a run",
    )

    parser = ArgumentParser(prog="callaudit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    upload_parser = add_command("upload-rubric", _upload_rubric, job_parser)
    upload_parser.add_argument("sheets")
    upload_parser.add_argument(
        "--format", choices=["csv", "json", "parquet"], default="csv"
    )
    add_command("register-prompts", _register_prompts, job_parser)

    transcribe_parser = add_command("transcribe", _transcribe, job_parser)
    transcribe_parser.add_argument(
        "--recognizer", required=True, type=resolve_name, metavar="MODULE:NAME"
    )
    transcribe_parser.add_argument("--locale", default=Transcriber.locale)
    transcribe_parser.add_argument("--custom-model")
    transcribe_parser.add_argument(
        "--path", help="one recording or one folder of the audio container"
    )
    transcribe_parser.add_argument(
        "--retry-failed",
        action="store_true",
        help="also take recordings that failed before",
    )

    audit_parser = add_command("audit", _audit, job_parser)
    audit_parser.add_argument(
        "--evaluator", required=True, type=resolve_name, metavar="MODULE:NAME"
    )
    audit_parser.add_argument(
        "--account-policies",
        action="store_true",
        help="redact only what each account asks for",
    )
    audit_parser.add_argument(
        "--waves",
        type=int,
        default=1,
        help="store the model's answers in this many parts",
    )
    audit_parser.add_argument(
        "--stage-report",
        metavar="FOLDER",
        help="write what each stage did per account as CSV",
    )
    add_command("store-verdicts", _store_verdicts, job_parser).add_argument(
        "--retry-quarantined", action="store_true"
    )

    report_parser = add_command("report", _report, job_parser)
    report_parser.add_argument("--from-period", metavar="YYYYMM")
    report_parser.add_argument(
        "--min-results", type=int, help="leave out calls with fewer verdicts"
    )
    report_parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="also write the report as CSV into this new folder",
    )
    add_command("compact", _compact, job_parser).add_argument(
        "period", metavar="YYYYMM"
    )
    add_command("unused-folders", _unused_folders, job_parser)
    add_command("released-files", _released_files, job_parser).add_argument(
        "output", metavar="FOLDER"
    )

    add_command("queries", _queries)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet into this new folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    return options.action(options) or 0
