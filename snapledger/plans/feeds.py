"""Change feeds computed during a sync. Pass one as the sync's ``feed`` argument."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from snapledger.operators.feeds import (
    Provider,
    catalog_change_feed,
    dependency_feed,
    latest_notifications,
)
from snapledger.sources.base import Source
from snapledger.sources.tables import TableSource
from snapledger.storage.store import Store

# A DataFrame of sync requests, or a function that builds one from the source, the store and the call time.
Feed = DataFrame | Callable[[Source, Store, datetime], DataFrame]


def by_timestamps(source: Source, store: Store, now: datetime) -> DataFrame:
    """Request each object once per ``last_altered`` value. A view's value ignores changes to its underlying tables."""
    return catalog_change_feed(source.inventory(), now)


def by_dependencies(source: TableSource, store: Store, now: datetime) -> DataFrame:
    """Request an object if it or any transitive dependency was rewritten or redefined since it was last copied.

    Objects with a dependency that is not file-backed are always requested. Depending on the current time does not
    cause a view to be requested.
    """
    return dependency_feed(
        store.labelled(source.input_states()), store.state().newest_manifest, now
    )


def by_notifications(path: str, provider: Provider, since: datetime) -> Feed:
    """Build a feed that requests each view's latest delivery from the Parquet notification table at ``path``."""
    return lambda source, store, now: latest_notifications(
        store.spark.read.parquet(path), provider, since
    )
