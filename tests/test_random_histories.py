"""Tests a store against an in-memory reference model over a random sequence of edits, syncs and compactions."""

from random import Random

from snapledger import Settings, compact_store, sync_database, unrecorded_copies
from snapledger.operators.audit import check_log_invariants
from tests.builders import read_database_contents, january_timestamp, packed, stored


def test_store_matches_reference_model(spark, store):
    rng, retained_runs, versions = Random(11), [], {}
    for day in range(1, 9):
        source = {
            name: [1] * rng.randrange(3)
            for name in rng.sample(["S.A", "S.a", "T.A"], 2)
        }
        latest = retained_runs[-1][0] if retained_runs else {}
        changed_tables = [name for name in source if source[name] != latest.get(name)]
        run_id = sync_database(
            packed(spark, source),
            store,
            now=january_timestamp(day),
            settings=Settings(keep_runs=None),
        )
        assert (run_id is not None) == bool(changed_tables)
        if changed_tables:
            versions = versions | {
                name: versions.get(name, 0) + 1 for name in changed_tables
            }
            retained_runs.append((latest | source, versions))
        if day % 3 == 0:
            keep_runs = rng.randint(1, 2)
            compact_store(store, keep_runs, now=january_timestamp(day, 12))
            retained_runs = retained_runs[-keep_runs:]
        assert len(stored(store)) == len(
            {snapshot for _, manifest in retained_runs for snapshot in manifest.items()}
        )

    assert [
        read_database_contents(store.as_of(-offset))
        for offset in range(len(retained_runs))
    ] == [contents for contents, _ in reversed(retained_runs)]
    assert check_log_invariants(store.log.read()).first().healthy
    assert unrecorded_copies(store).isEmpty()
