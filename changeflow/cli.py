"""The command line: one sub-command for each job of a deployment, and one for the ready-made queries."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc

from changeflow.contract import Contract
from changeflow.jobs.acceptance import run_acceptance
from changeflow.jobs.chain import run_pipeline
from changeflow.jobs.evidence import Deployment, RunRefused, Verifier
from changeflow.jobs.sending import replay_requested, replay_supplied, send_probe
from changeflow.jobs.setup import SetupRefused, prepare_source
from changeflow.jobs.tables import run_requests
from changeflow.operators.proofs import PASSED
from changeflow.queries.catalog import get_all_queries
from changeflow.queries.fleet import PROBE_VALUES, SIGNALS
from changeflow.session import build_session
from changeflow.sources import schemas
from changeflow.sources.audit_store import AuditStore
from changeflow.sources.endpoints import (
    Endpoint,
    read_changes,
    read_deliveries,
    subscribe,
)
from changeflow.sources.folders import create_empty_dataframe
from changeflow.streaming.publisher import publish_stream
from changeflow.streaming.receiver import Receiver, ReceiverLocations
from changeflow.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER

_SHOW_MAX_ROWS = 40
_SHOW_TRUNCATE_CHARS = 70


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one sub-command. A refused setup or a failed proof ends the process with status 1."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
    else:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    return 0


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of vehicle-signal tables."""
    result = get_all_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_SHOW_MAX_ROWS, truncate=_SHOW_TRUNCATE_CHARS)


def _setup(spark: SparkSession, options: Namespace) -> None:
    """Create the source table and checkpoint folder, or refuse to start."""
    try:
        report = prepare_source(
            spark,
            options.contract,
            options.table,
            options.checkpoint,
            options.empty,
            options.location,
            options.format,
        )
    except SetupRefused as refusal:
        raise SystemExit(str(refusal)) from refusal
    print(json.dumps(report._asdict()))


def _drive(spark: SparkSession, options: Namespace) -> None:
    """Apply insert and update requests in order, and write the new table, changes and receipts to a new folder."""
    table = (
        spark.table(options.table)
        if options.table
        else spark.read.parquet(options.rows)
    )
    requests = spark.read.parquet(options.requests)
    receipts = run_requests(
        table, requests, options.contract, options.first_version, options.output
    )
    _show_counts(receipts, "outcome")
    print(f"change feed: {options.output}/changes")


def _probe(spark: SparkSession, options: Namespace) -> None:
    """Send the connectivity probe to a sink."""
    send_probe(spark, options.contract, options.values, options.sink)
    print(f"sent {options.contract.probe_id}")


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Stream a change feed to a sink as keyed envelopes."""
    stream = publish_stream(
        spark,
        options.contract,
        options.source,
        options.sink,
        options.checkpoint,
        options.trigger,
    )
    stream.awaitTermination()


def _receive(spark: SparkSession, options: Namespace) -> None:
    """Validate a stream of deliveries and capture each event once."""
    read = subscribe if options.from_sink else read_deliveries
    locations = ReceiverLocations(options.audit, options.telemetry, options.quarantine)
    receiver = Receiver(spark, options.contract, locations)
    receiver.start(
        read(spark, options.source, streaming=True), options.checkpoint, options.trigger
    ).awaitTermination()


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Send requested events again from the audit store."""
    audit = AuditStore(spark, options.audit, options.contract).read()
    requests = _read_parquet_or_empty(spark, options.requests, schemas.REPLAY_REQUESTS)
    _show_counts(
        replay_requested(requests, audit, options.contract, options.sink), "status"
    )


def _resend(spark: SparkSession, options: Namespace) -> None:
    """Validate the `body` of each row of a table, such as corrected dead letters, and send the valid ones."""
    answers = replay_supplied(
        spark.read.parquet(options.envelopes).select("body"),
        options.contract,
        options.sink,
    )
    _show_counts(
        answers.select(coalesce("reason", "status").alias("outcome")), "outcome"
    )


def _accept(spark: SparkSession, options: Namespace) -> None:
    """Put requests through a new deployment, with a restart and a replay, and prove every change."""
    verdicts = run_acceptance(
        spark.read.parquet(options.requests),
        options.contract,
        options.table,
        options.output,
    )
    _show_counts(verdicts, "verdict")
    if not verdicts.filter(col("verdict") != PASSED).isEmpty():
        raise SystemExit(f"some changes were not proven; see {options.output}/evidence")


def _chain(spark: SparkSession, options: Namespace) -> None:
    """Publish, receive and reconcile a change feed in one run."""
    report = run_pipeline(spark, options.contract, options.source, options.output)
    report.orderBy(desc("commit_date"), "change_type").show(_SHOW_MAX_ROWS)


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Run the acceptance proofs and write their evidence as a new run in the output folder."""
    places = (
        options.audit,
        options.telemetry,
        options.deliveries,
        options.restarts,
        options.replays,
    )
    deployment = Deployment(
        target=json.dumps([options.source.path, options.source.table, *places]),
        feed=read_changes(spark, options.source, options.contract),
        deliveries=_read_parquet_or_empty(
            spark, options.deliveries, schemas.DELIVERIES
        ),
        audit=AuditStore(spark, options.audit, options.contract).read(),
        telemetry=_read_parquet_or_empty(spark, options.telemetry, schemas.TELEMETRY),
        restarts=_read_parquet_or_empty(spark, options.restarts, schemas.RESTARTS),
        replays=_read_parquet_or_empty(spark, options.replays, schemas.REPLAY_REQUESTS),
    )
    try:
        run = Verifier(spark, options.contract, options.output).verify(
            deployment, options.resume, options.abandon
        )
    except RunRefused as refusal:
        raise SystemExit(str(refusal)) from refusal
    summary = run.summary()
    summary.orderBy("check_name").show()
    if not summary.filter(~col("passed")).isEmpty():
        raise SystemExit(f"some proofs failed; their rows are in {run.folder.path}")


def _read_parquet_or_empty(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path)
        if path
        else create_empty_dataframe(spark, schema)
    )


def _show_counts(rows: DataFrame, column: str) -> None:
    rows.groupBy(column).count().orderBy(column).show()


def _endpoint(text: str) -> Endpoint:
    return Endpoint(**json.loads(text)) if text.startswith("{") else Endpoint(text)


def _contract(path: str) -> Contract:
    return Contract.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="changeflow",
        description="Publish, capture and reconcile the changes of a table.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--contract",
        type=_contract,
        default=SIGNALS,
        help="a JSON file; default: vehicle signals",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable[[SparkSession, Namespace], None], *required: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.removeprefix("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in required:
            if name in ("source", "sink"):
                added.add_argument(
                    f"--{name}",
                    required=True,
                    type=_endpoint,
                    help="a Parquet path or a JSON endpoint",
                )
            else:
                added.add_argument(f"--{name}", required=True)
        return added

    query = command(_query, "tables")
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see `changeflow list`"
    )
    query.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its start",
    )

    setup = command(_setup, "table", "checkpoint")
    setup.add_argument("--location", help="where a new table keeps its files")
    setup.add_argument("--format", default="parquet")
    setup.add_argument(
        "--in-use",
        dest="empty",
        action="store_false",
        help="accept existing rows and progress",
    )

    drive = command(_drive, "requests", "output")
    drive.add_argument(
        "--first-version",
        required=True,
        type=int,
        help="the version of the first new commit",
    )
    start = drive.add_mutually_exclusive_group(required=True)
    start.add_argument(
        "--table", help="start from this catalog table, which is only read"
    )
    start.add_argument(
        "--rows",
        help="start from this Parquet folder, such as the `table` of an earlier output",
    )

    command(_probe, "sink").add_argument(
        "--values", type=json.loads, default=PROBE_VALUES, help="its columns, as JSON"
    )

    publish = command(_publish, "source", "sink", "checkpoint")
    receive = command(
        _receive, "source", "audit", "telemetry", "quarantine", "checkpoint"
    )
    receive.add_argument(
        "--from-sink", action="store_true", help="the source is a publisher's file sink"
    )
    for stream in (publish, receive):
        stream.add_argument(
            "--trigger",
            default=DEFAULT_TRIGGER,
            help=f"an interval, or {AVAILABLE_NOW}",
        )

    command(_replay, "requests", "audit", "sink")
    command(_resend, "envelopes", "sink")
    command(_accept, "table", "requests", "output")
    command(_chain, "source", "output")
    verify = command(_verify, "source", "audit", "telemetry", "output")
    for name in ("deliveries", "restarts", "replays"):
        verify.add_argument(f"--{name}")
    stopped = verify.add_mutually_exclusive_group()
    stopped.add_argument(
        "--resume",
        action="store_true",
        help="finish the stopped run, if its inputs are unchanged",
    )
    stopped.add_argument(
        "--abandon",
        action="store_true",
        help="leave a stopped run as it is and start a new one",
    )
    return parser
