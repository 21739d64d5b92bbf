"""Run the acceptance checks and save their results as evidence, with one folder per run."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from changeflow.contract import Contract
from changeflow.operators.credentials import union_message_bodies, scan_secrets
from changeflow.operators.proofs import (
    SUMMARY_SCHEMA,
    check_replay,
    check_restart,
    evidence_summary,
    verify_changes,
)
from changeflow.session import run_concurrently
from changeflow.sources.folders import (
    Folder,
    FolderSeries,
    drafting,
    write_json_once,
    write_table,
    write_tables_atomically,
)

VerificationCheck = Callable[[], Mapping[str, DataFrame]]

_STATE = "run.json"
_SUMMARY = "summary.json"
_PROOFS = "proofs"

# Excludes staging folders and marker files, which start with an underscore.
_PUBLISHED_GLOB = "[a-z]*"


@dataclass(frozen=True)
class Deployment:
    """The deployment's output tables to verify. `target` identifies their location."""

    target: str
    feed: DataFrame
    deliveries: DataFrame
    audit: DataFrame
    telemetry: DataFrame
    restarts: DataFrame
    replays: DataFrame

    def fingerprint(self) -> str:
        """Return a hash of the tables' input file names, which changes when new rows are written."""
        tables = (
            self.feed,
            self.deliveries,
            self.audit,
            self.telemetry,
            self.restarts,
            self.replays,
        )
        return hashlib.sha256(
            json.dumps([sorted(table.inputFiles()) for table in tables]).encode()
        ).hexdigest()


class RunRefused(RuntimeError):
    """Raised when a call conflicts with the evidence folder's saved state. Nothing is modified."""

    def __init__(self, reason: str, folder: str) -> None:
        super().__init__(f"{reason} in {folder}")
        self.reason = reason


@dataclass(frozen=True)
class VerificationRun:
    """The saved state and evidence of one verification run."""

    folder: Folder
    contract: Contract

    @property
    def state(self) -> dict[str, str]:
        """The run metadata: `run_id`, `target`, `table`, the input `fingerprint` and `started_at`."""
        return json.loads(self.folder.read_text(_STATE))

    @property
    def is_finished(self) -> bool:
        """Whether all check results and their summary have been saved."""
        return (self.folder / _SUMMARY).exists()

    def summary(self) -> DataFrame:
        """Return the saved summary, or summarise the completed checks if the run is unfinished."""
        spark = self.folder.spark
        checks_dir = self.folder / _PROOFS
        if self.is_finished:
            return spark.read.schema(SUMMARY_SCHEMA).json((self.folder / _SUMMARY).path)
        saved = [checks_dir / name for name in checks_dir.names(_PUBLISHED_GLOB)]
        tables = {
            name: spark.read.parquet((check / name).path)
            for check in saved
            for name in check.names(_PUBLISHED_GLOB)
        }
        return evidence_summary(spark, self.contract, **tables)


class Verifier:
    """Verifies deployments and saves the evidence in one folder. A new run never modifies or reuses earlier runs."""

    def __init__(self, spark: SparkSession, contract: Contract, folder: str) -> None:
        self._spark, self._contract = spark, contract
        self._root = Folder(spark, folder)
        self._runs = FolderSeries(self._root, "run")

    def verify(
        self, deployment: Deployment, resume: bool = False, abandon: bool = False
    ) -> VerificationRun:
        """Run all checks under a new run id or, with `resume`, the remaining checks of the unfinished run.

        Raises `RunRefused` with `unfinished_run` if the latest run is unfinished and neither `resume` nor
        `abandon` (which leaves it as is) is set. Resuming can fail with `nothing_to_resume`, `other_target`, or
        `changed_inputs` if rows were written after the run started, since its saved results do not cover them.
        """
        run = self._resume(deployment) if resume else self._start(deployment, abandon)
        run_concurrently(
            self._spark,
            *(
                partial(self.prove, run, *check)
                for check in self._proofs(deployment).items()
            ),
        )
        write_json_once(run.summary(), (run.folder / _SUMMARY).path)
        return run

    def prove(self, run: VerificationRun, name: str, check: VerificationCheck) -> None:
        """Run one check and write its result tables atomically, unless they already exist for this run."""
        result_dir = run.folder / _PROOFS / name
        if not result_dir.exists():
            write_tables_atomically(check(), result_dir.path)

    def latest_run(self) -> VerificationRun | None:
        """Return the most recently started run, finished or not, or `None` if there are no runs."""
        run_count = self._runs.next_number()
        return (
            VerificationRun(self._runs[run_count - 1], self._contract)
            if run_count
            else None
        )

    def _start(self, deployment: Deployment, abandon: bool) -> VerificationRun:
        run_number = self._runs.next_number()
        if (
            run_number
            and not abandon
            and not VerificationRun(
                self._runs[run_number - 1], self._contract
            ).is_finished
        ):
            raise RunRefused("unfinished_run", self._root.path)
        state = {
            "run_id": uuid.uuid4().hex,
            "started_at": datetime.now(UTC).isoformat(),
            "target": deployment.target,
            "table": self._contract.audit_prefix,
            "fingerprint": deployment.fingerprint(),
        }
        with drafting(self._root) as staging_dir:
            staging_dir.write_bytes(_STATE, json.dumps(state).encode())
            if not staging_dir.publish(self._runs[run_number]):
                raise RunRefused("unfinished_run", self._root.path)
        return VerificationRun(self._runs[run_number], self._contract)

    def _resume(self, deployment: Deployment) -> VerificationRun:
        run = self.latest_run()
        if run is None or run.is_finished:
            raise RunRefused("nothing_to_resume", self._root.path)
        state = run.state
        if (state["target"], state["table"]) != (
            deployment.target,
            self._contract.audit_prefix,
        ):
            raise RunRefused("other_target", self._root.path)
        if state["fingerprint"] != deployment.fingerprint():
            raise RunRefused("changed_inputs", self._root.path)
        return run

    def _proofs(self, deployment: Deployment) -> dict[str, VerificationCheck]:
        contract = self._contract
        feed = deployment.feed
        audit = deployment.audit
        telemetry = deployment.telemetry
        bodies = union_message_bodies(deployment.deliveries, audit)
        body_counts = bodies.groupBy("source_table").agg(count("*").alias("body_count"))
        return {
            "changes": lambda: {
                "changes": verify_changes(feed, audit, telemetry, contract)
            },
            "restarts": lambda: {
                "restarts": check_restart(
                    deployment.restarts, feed, audit, telemetry, contract
                )
            },
            "replays": lambda: {
                "replays": check_replay(deployment.replays, audit, telemetry, contract)
            },
            "secrets": lambda: {
                "secrets": scan_secrets(bodies, "body"),
                "scanned": body_counts,
            },
        }


def prove_changes(
    feed: DataFrame,
    audit: DataFrame,
    telemetry: DataFrame,
    contract: Contract,
    path: str,
) -> DataFrame:
    """Write each event's verification result to the new folder `path` and return the written results."""
    return write_table(verify_changes(feed, audit, telemetry, contract), path)
