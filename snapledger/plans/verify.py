"""VERIFY: re-read stored snapshots and validate them against their manifest, without accessing the source."""

import re
from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from snapledger.functions.sql import aliased_exprs
from snapledger.operators.history import IS_CREATED
from snapledger.schemas import NAME_KEY
from snapledger.session import freeze, pages, create_small_df, union_in_stages
from snapledger.storage.snapshots import STORAGE_COLUMNS, Snapshot
from snapledger.storage.store import Store

# Predicate for verification results whose snapshot does not match the manifest.
DAMAGED = "status NOT IN ('ok', 'unchecked')"

# Spark error classes that indicate corrupt files or an invalid directory layout, as opposed to a cluster failure.
_BAD_FILE_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CONFLICTING_PARTITION|CONFLICTING_DIRECTORY|INVALID_PARTITION)"
)
_RESCAN_SCHEMA = (
    "location string, found_rows bigint, found_fingerprint bigint, is_stored boolean"
)


def get_snapshot_inventory(store: Store) -> DataFrame:
    """Return the CREATE row of every snapshot ever made, with current ``stored`` and ``namespace_exists`` flags."""
    stored_locations = store.snapshots.inventory().selectExpr(
        "location", "true AS stored"
    )
    folders = [
        (folder, True) for folder in store.files.names(store.snapshots.files.root)
    ]
    return (
        store.log.read()
        .filter(IS_CREATED)
        .join(stored_locations, "location", "left")
        .selectExpr("*", "substring_index(location, '/', 1) AS folder")
        .join(
            create_small_df(
                store.spark, folders, "folder string, namespace_exists boolean"
            ),
            "folder",
            "left",
        )
        .fillna(False, ["stored", "namespace_exists"])
        .drop("folder")
    )


def unrecorded_copies(store: Store) -> DataFrame:
    """Return the ``location`` and ``bytes`` of uncommitted copies from failed or in-progress syncs."""
    return store.snapshots.inventory().join(
        store.log.read().filter(IS_CREATED), "location", "left_anti"
    )


def rescan(store: Store, log_rows: DataFrame, fingerprints: bool = True) -> DataFrame:
    """Add ``is_stored``, ``found_rows`` and ``found_fingerprint`` to object log rows.

    The row count and fingerprint are null for missing or unreadable snapshots. A snapshot is hashed only if
    ``fingerprints`` is true and it was recorded with a fingerprint.
    """

    def scan_pages() -> Iterator[DataFrame]:
        yield create_small_df(store.spark, [], _RESCAN_SCHEMA)
        for page in pages(
            log_rows.selectExpr(
                *STORAGE_COLUMNS, "target_fingerprint IS NOT NULL AS checked"
            )
        ):
            stored_locations = store.snapshots.present(row.location for row in page)
            snapshots = [
                Snapshot.of(row, fingerprints and row.checked)
                for row in page
                if row.location in stored_locations
            ]
            yield from _scan_snapshots(store, list(dict.fromkeys(snapshots)))

    return log_rows.join(union_in_stages(scan_pages()), "location", "left").fillna(
        {"is_stored": False}
    )


def verify_store(store: Store, selector: int = 0) -> DataFrame:
    """Verify the snapshots of a run (the latest by default). See :func:`verify_manifest`."""
    return verify_manifest(store, store.manifest(store.resolve(selector)))


def verify_manifest(store: Store, manifest: DataFrame) -> DataFrame:
    """Return each object's ``status``: missing, unreadable, row_count_mismatch, unchecked, content_mismatch or ok."""
    return rescan(store, manifest).selectExpr(
        *NAME_KEY,
        "target_row_count AS recorded_rows",
        "found_rows",
        """CASE WHEN NOT is_stored THEN 'missing'
                WHEN found_rows IS NULL THEN 'unreadable'
                WHEN found_rows <> target_row_count THEN 'row_count_mismatch'
                WHEN target_fingerprint IS NULL THEN 'unchecked'
                WHEN found_fingerprint <> target_fingerprint THEN 'content_mismatch'
                ELSE 'ok' END AS status""",
    )


def _scan_snapshots(store: Store, snapshots: Sequence[Snapshot]) -> Iterator[DataFrame]:
    """Scan a batch of snapshots. One bad file fails the whole scan, so bisect to isolate the unreadable snapshots."""
    try:
        stats = freeze(store.snapshots.measure(snapshots))
    except (Py4JJavaError, PySparkException) as error:
        if not _BAD_FILE_ERROR_PATTERN.search(str(error)):
            raise
        if mid := len(snapshots) // 2:
            yield from _scan_snapshots(store, snapshots[:mid])
            yield from _scan_snapshots(store, snapshots[mid:])
        else:
            yield create_small_df(
                store.spark, [(snapshots[0].location, None, None, True)], _RESCAN_SCHEMA
            )
    else:
        result_columns = aliased_exprs(
            found_rows="row_count", found_fingerprint="fingerprint", is_stored="true"
        )
        yield stats.select("location", *result_columns)
