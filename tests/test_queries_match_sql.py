"""Check that built-in queries match their SQL equivalents exactly and avoid Cartesian products."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from snapledger import queries
from tests.compare import assert_matches_sql, get_physical_plan

# Hashes and file metadata that the reference SQL cannot compute. Other tests check their properties.
COLUMNS_NOT_IN_SQL = {
    "bootstrap_feed": ["request_id"],
    "catalog_change_feed": ["request_id"],
    "catalog_inventory": ["bytes", "last_altered"],
    "compact_object_log": ["request_id"],
    "fingerprint_objects": ["fingerprint"],
    "fingerprint_tables": ["fingerprint"],
    "full_scan_requests": ["request_id"],
    "latest_notifications": ["request_id"],
    "plan_full_sync": ["request_id"],
    "stream_fingerprints": ["fingerprint"],
    "sync_daily_by_fingerprint": ["target_fingerprint"],
    "sync_database_first_load": [
        "source_fingerprint",
        "target_fingerprint",
        "target_bytes",
    ],
}

PLAIN_TABLE_QUERIES = {
    "catalog_inventory",
    "fingerprint_tables",
    "sync_database_first_load",
}

ORDERED_GROUP_QUERIES = [
    "audit_log_invariants",
    "balanced_shards",
    "call_durations",
    "delivery_version_gaps",
    "detect_suspect_deliveries",
    "fixed_batches",
    "redundant_copies",
    "request_fulfilment_lag",
    "resolve_run",
    "run_summary",
    "shard_load",
    "snapshot_validity_intervals",
    "sync_outages",
    "worker_long_tail",
]


def _collect_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    queries_with_sql = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = vars(importlib.import_module(module_info.name))
        for constant in (name for name in module if name.endswith("_SQL")):
            name = constant.removesuffix("_SQL").lower()
            queries_with_sql[name] = (module[name], module[constant])
    return queries_with_sql


QUERIES_WITH_SQL = _collect_queries_with_sql()
REPORT_QUERIES = [
    name
    for name, (query, _) in QUERIES_WITH_SQL.items()
    if not query.__module__.endswith(("syncs", "lifecycle", "streams"))
]


def _check(spark, name: str, data_dir: str) -> None:
    query, sql = QUERIES_WITH_SQL[name]
    result_df = query(spark, data_dir).drop(*COLUMNS_NOT_IN_SQL.get(name, []))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_dir, sample_dir
) -> dict[tuple[str, str], Future]:
    """Return a future for each selected comparison. They run concurrently because small jobs leave cores idle."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result_matches
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["tables"], case["name"]): pool.submit(
                _check, spark, case["name"], data_dirs[case["tables"]]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize(
    ("tables", "name"),
    [
        *(
            ("awkward", name)
            for name in QUERIES_WITH_SQL
            if name not in PLAIN_TABLE_QUERIES
        ),
        *(
            ("sample", name)
            for name in [
                *REPORT_QUERIES,
                "sync_database_first_load",
                "sync_daily_by_fingerprint",
            ]
        ),
    ],
)
def test_result_matches(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", ORDERED_GROUP_QUERIES)
def test_result_matches_with_sliced_groups(spark, awkward_dir, many_slices, name):
    _check(spark, name, awkward_dir)
