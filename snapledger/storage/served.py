"""Look up the request ids served by a store's runs without scanning every run."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from snapledger.storage.tables import Batch, BatchTable

# A lookup reads fewer than this many manifests, plus one summary.
RUNS_PER_SUMMARY = 32

# Write a Bloom filter on request_id in each file, sized adaptively to the number of ids.
REQUEST_INDEX_OPTIONS = {
    "parquet.bloom.filter.enabled#request_id": "true",
    "parquet.bloom.filter.fpp#request_id": "1e-6",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#request_id": "9",
}


class ServedRequestIndex:
    """An index over the request ids in ``log``.

    A *summary* is keyed by run id and holds the distinct request ids of all runs up to that one. The ids are sorted,
    so a lookup skips nearly all Parquet pages, even when ids are hashes. Summaries are derived from the log alone:
    a store without any, such as a replica after failover, returns the same results and builds its own.
    """

    def __init__(self, log: BatchTable, root: str):
        self._log = log
        self._summaries = BatchTable(
            log.spark,
            f"{root}/served_requests",
            "request_id bigint",
            REQUEST_INDEX_OPTIONS,
        )

    def among(self, request_ids: Iterable[int], runs: Sequence[Batch]) -> DataFrame:
        """Return the ``request_ids`` served by ``runs``, a prefix of the log's manifests.

        At least one id is required. Ids are not deduplicated.
        """
        id_literals = ", ".join(f"{request_id:d}L" for request_id in request_ids)
        return self._ids(*self._covering(runs)).filter(f"request_id IN ({id_literals})")

    def catch_up(self, runs: Sequence[Batch]) -> None:
        """Summarize ``runs``, a prefix of the log's manifests, if at least ``RUNS_PER_SUMMARY`` are unsummarized."""
        summaries, unsummarized_runs = self._covering(runs)
        if len(unsummarized_runs) >= RUNS_PER_SUMMARY:
            ids_df = self._ids(summaries, unsummarized_runs).dropna().distinct()
            self._summaries.append(
                ids_df.orderBy("request_id"), unsummarized_runs[-1].number
            )

    def _covering(self, runs: Sequence[Batch]) -> tuple[list[Batch], list[Batch]]:
        """Return the latest summary that does not extend past ``runs``, if any, and the runs after it."""
        for summary in self._summaries.newest_first():
            if runs and summary.number <= runs[-1].number:
                return [summary], [run for run in runs if run.number > summary.number]
        return [], list(runs)

    def _ids(self, summaries: Sequence[Batch], runs: Sequence[Batch]) -> DataFrame:
        return self._summaries.read(summaries).union(
            self._log.read(runs).select("request_id")
        )
