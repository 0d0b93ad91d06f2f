"""Versioned, auditable copies of whole databases on Apache Spark."""

from snapledger.plans.adopt import adopt_store
from snapledger.plans.catalog import create_views
from snapledger.plans.compact import compact_store, due_for_removal
from snapledger.plans.daily import backfill, daily_cycle
from snapledger.plans.feeds import by_dependencies, by_notifications, by_timestamps
from snapledger.plans.methods import run_method
from snapledger.plans.refresh import publish_run
from snapledger.plans.repair import repair_store
from snapledger.plans.replicate import replicate_store
from snapledger.plans.sync import record_copies, snapshot_copy, sync_database
from snapledger.plans.verify import unrecorded_copies, verify_store
from snapledger.settings import Settings
from snapledger.sources.formats import Declaration
from snapledger.sources.packed import DailyExports, PackedSource
from snapledger.sources.tables import SourceTable, TableSource
from snapledger.storage.files import Workspace
from snapledger.storage.store import Store
from snapledger.storage.target import Target

__all__ = [
    "DailyExports",
    "Declaration",
    "PackedSource",
    "Settings",
    "SourceTable",
    "Store",
    "TableSource",
    "Target",
    "Workspace",
    "adopt_store",
    "backfill",
    "by_dependencies",
    "by_notifications",
    "by_timestamps",
    "compact_store",
    "create_views",
    "daily_cycle",
    "due_for_removal",
    "publish_run",
    "record_copies",
    "repair_store",
    "replicate_store",
    "run_method",
    "snapshot_copy",
    "sync_database",
    "unrecorded_copies",
    "verify_store",
]
