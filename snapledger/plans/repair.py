"""REPAIR: replace current snapshots that were deleted or modified by recopying their objects from the source."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.plans.refresh import publish_run
from snapledger.plans.sync import CopyJob
from snapledger.plans.verify import DAMAGED, verify_manifest
from snapledger.schemas import NAME_KEY
from snapledger.session import freeze
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.sources.base import Source
from snapledger.storage.store import Store
from snapledger.storage.target import Target

REPAIR_REASON = "damaged"


class RepairResult(NamedTuple):
    """The outcome of a repair.

    Attributes:
        findings: Verification results for each object, plus a ``repaired`` flag. A damaged object that no longer
            exists in the source cannot be repaired.
        run_id: The run that lists the new snapshots, or ``None`` if nothing was copied.
    """

    findings: DataFrame
    run_id: int | None


def repair_store(
    source: Source,
    store: Store,
    targets: Sequence[Target] = (),
    now: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> RepairResult:
    """Verify the latest run, and recopy only the objects whose snapshots are missing, unreadable or modified.

    A sync would skip them because their sources still match the logged fingerprints. Each gets its next version in a
    new run; existing snapshots and log rows are unchanged. Any of ``targets`` that publishes a replaced snapshot is
    then refreshed to the latest run, excluding unrecoverable snapshots. An interrupted repair is completed by the
    next one, and a repair that finds no damage changes nothing.
    """
    with store.call("REPAIR", now) as call:
        job = CopyJob(source.reopened(), store, store.state(), call, settings)
        findings = freeze(verify_manifest(store, job.state.newest_manifest))
        for finding in findings.filter(DAMAGED).toLocalIterator():
            call.detail(
                f"DAMAGED {finding.table_schema}.{finding.table_name}: {finding.status}"
            )
        run_id = job.record(
            job.copy(
                job.forced(findings.filter(DAMAGED).select(*NAME_KEY), REPAIR_REASON)
            )
        )

    manifest_df = store.state().newest_manifest
    replaced_df = manifest_df.filter(F.col("reason") == REPAIR_REASON).selectExpr(
        *NAME_KEY, "prev_table_version AS version"
    )
    for target in targets:
        if (
            not target.published()
            .listing.join(replaced_df, [*NAME_KEY, "version"], "left_semi")
            .isEmpty()
        ):
            publish_run(store, target, now=now, skip_missing=True)
    repair_status_df = manifest_df.selectExpr(
        *NAME_KEY, f"{run_id is not None} AND action = 'CREATE' AS repaired"
    )
    return RepairResult(findings.join(repair_status_df, list(NAME_KEY)), run_id)
