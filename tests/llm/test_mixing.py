"""Tests comparing hash-threshold mixing with sort-based sampling and iterative budget reallocation."""

from collections import Counter
from random import Random

import pytest

from snapledger.llm.mixing import Mixer, assign_cyclic_weights
from snapledger.session import freeze, create_small_df
from tests.compare import get_final_plan, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    get_preserved_columns,
    with_conflicting_columns,
)

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        remaining, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def reference_copy_counts(
    hashed_docs: list[tuple[int, int, int]], target: float
) -> dict[int, int]:
    """Return copies per document, cycling in hash order while each copy brings the total size closer to the target."""
    epochs, remaining = divmod(int(target + 0.5), sum(size for *_, size in hashed_docs))
    copies = {}
    for _, doc_id, size in sorted(hashed_docs):
        copies[doc_id] = epochs + (remaining > 0 and 2 * remaining >= size)
        remaining -= size
    return copies


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(1)
    sources = rng.choices(["hot", "a", "b", "tiny", None], [60, 20, 12, 1, 7], k=900)
    return create_small_df(
        spark,
        [
            (doc_id, source, int(rng.paretovariate(1)))
            for doc_id, source in enumerate(sources)
        ],
        SIZED,
    )


@pytest.mark.parametrize(
    "bucket_bits", [12, 3], ids=["one refinement", "many refinements"]
)
def test_nested_mixes_match_sort_based_reference(spark, skewed, bucket_bits):
    weights = {"hot": 1.0, "a": 2.0, "b": 3.0, "tiny": 3.0, None: 2.5}
    budgets = (0.1, 1.0, 1.5)
    mixer = Mixer(bucket_bits=bucket_bits)
    plan_df = freeze(
        mixer.plan(
            skewed, create_small_df(spark, list(weights.items()), WEIGHTS), budgets
        )
    )
    hashed_docs = rows(
        skewed,
        "source",
        "shiftrightunsigned(xxhash64(0, doc_id, size), 4)",
        "doc_id",
        "size",
    )
    docs_by_source = {
        source: [row[1:] for row in hashed_docs if row[0] == source]
        for source in weights
    }
    sizes = {
        source: sum(size for *_, size in docs)
        for source, docs in docs_by_source.items()
    }
    previous_copies = Counter()
    for budget in budgets:
        mixed_rows = rows(
            mixer.assign(skewed.repartition(5), plan_df, budget),
            "doc_id",
            "copies",
            "source",
            "target",
        )
        targets = reference_targets(sizes, weights, budget)
        assert {source: target for *_, source, target in mixed_rows} == pytest.approx(
            targets
        )
        copies = Counter({doc_id: count for doc_id, count, *_ in mixed_rows})
        assert copies == sum(
            (
                Counter(reference_copy_counts(docs_by_source[source], targets[source]))
                for source in weights
            ),
            Counter(),
        )
        assert previous_copies < copies and max(copies.values()) <= 3
        previous_copies = copies


def test_draw_does_not_sort_or_shuffle_documents(spark, skewed):
    mixer = Mixer()
    sampled_df = mixer.draw(
        skewed, mixer.plan(skewed, assign_cyclic_weights(skewed, [1]), [9]), 9
    )
    assert rows(sampled_df, "doc_id", "epoch") == [
        (doc_id, epoch) for doc_id in range(900) for epoch in (1, 2, 3)
    ]
    assert "Sort" not in get_final_plan(
        sampled_df
    ) and "hashpartitioning" not in get_final_plan(sampled_df)


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    sources = ["B", "a", "a", "￿", "\N{GRINNING FACE}", None, ""]
    weights_df = assign_cyclic_weights(
        create_small_df(spark, [(0, source, 1) for source in sources], SIZED),
        [1, 2, 3, 4],
    )
    assert dict(rows(weights_df)) == {
        "": 1,
        "B": 2,
        "a": 3,
        "￿": 4,
        "\N{GRINNING FACE}": 1,
        None: 2,
    }


def test_handles_edge_case_rows_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("snapledger.session.SMALL_BYTES", 0)
    monkeypatch.setattr("snapledger.operators.skew.BROADCAST_ROWS", 0)
    edge_case_rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, None, 10),
        (2, "void", None),
        (3, "void", -4),
        (4, "unwanted", 20),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, edge_case_rows, SIZED).withColumnRenamed("size", "words")
    )
    mixer = Mixer(size="words")
    weights_df = create_small_df(
        spark,
        [("a", 1.0), ("a", None), (None, 1.0), ("void", 5.0), ("absent", 9.0)],
        WEIGHTS,
    )
    mixed_df = mixer.assign(
        docs_df.selectExpr("*", "'old' AS copies"), mixer.plan(docs_df, weights_df)
    )
    assert rows(mixed_df, "doc_id", "source_size", "target", "copies") == [
        (None, 10, 20, 2),
        (1, 10, 20, 2),
        (1, 10, 20, 2),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 20, 0, 0),
    ]
    assert get_preserved_columns(mixed_df) == set(CONFLICTING_COLUMNS)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_small_df(spark, [], SIZED)
    mixer = Mixer()
    assert (
        rows(
            mixer.draw(
                docs_df, mixer.plan(docs_df, assign_cyclic_weights(docs_df, [1]))
            )
        )
        == []
    )
