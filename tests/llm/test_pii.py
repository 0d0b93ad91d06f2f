"""Tests for PII detection and redaction: validated formats against a regex reference, and bootstrapped patterns.

All addresses, numbers and keys in this file are synthetic test data.
"""

import math
import re
from random import Random

import pytest

from snapledger.llm.pii import (
    BootstrapConfig,
    extract_assigned_secrets,
    find_personal_data,
    redact_personal_data,
    propagate_confidence,
)
from snapledger.session import create_small_df
from tests.compare import get_final_plan, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    get_preserved_columns,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_unvalidated_spans(detected_df) -> set[tuple[str, str]]:
    return {
        (span.kind, row.text[span.start : span.end])
        for row in detected_df.collect()
        for span in row.spans
        if not span.validated
    }


def test_validated_spans_match_regex_reference(spark):
    rng = Random(5)
    fragments = [
        *" .-+@()\n0179aZ_é\N{GRINNING FACE}",
        CARD_NUMBER,
        "10.0.0.1",
        "256",
        "0001",
        "a@b.cd",
    ]
    fragments += ["+1 555 010 99", "00000000"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        f"1 2 3 4 {CARD_NUMBER}",
        f"{CARD_NUMBER}  {CARD_NUMBER}--5",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    detected_df = find_personal_data(with_conflicting_columns(documents(spark, texts)))
    span_rows = rows(detected_df, "doc_id", "filter(spans, s -> s.validated)")
    for (_, spans), text in zip(span_rows, texts, strict=True):
        assert sorted((span.kind, span.start, span.end) for span in spans) == sorted(
            reference_spans(text)
        )
    assert get_preserved_columns(detected_df) == set(CONFLICTING_COLUMNS) - {"spans"}


def test_long_runs_and_texts_are_scanned_without_truncation(spark):
    runs = ["7" * 200_000, "1 " * 100_000, "a" * 200_000 + " @", "+1" + "-" * 200_000]
    runs += ["x@" + "y." * 50_000 + "z", "1.1.1.1 " * 5000]
    detected_df = find_personal_data(
        documents(spark, [f"{run} or a@b.cd" for run in runs]),
        bootstrap=BootstrapConfig(rounds=1),
    )
    assert rows(
        detected_df, "doc_id", "size(spans)", "element_at(spans, -1).end = length(text)"
    ) == [
        (0, 1, True),
        (1, 1, True),
        (2, 1, True),
        (3, 1, True),
        (4, 2, True),
        (5, 5001, True),
    ]


def test_bootstrapped_patterns_detect_new_identifiers_each_round(spark):
    local_numbers = [f"(555) 010-00{number}" for number in range(10, 18)]
    texts = [
        f"Please call me at +1 555 010 99{number} today." for number in range(10, 50)
    ]
    texts += [
        f"Please call me at {number} today.\nHotline: {number}"
        for number in local_numbers
    ]
    texts += [
        "Hotline: 0800 000111",
        "Ticket 55501234 is closed.",
        "Please call me at noon today.",
        "see 0800 000111",
    ]
    docs_df = documents(spark, texts)
    first_round_spans = {("phone", number) for number in local_numbers}
    assert (
        collect_unvalidated_spans(
            find_personal_data(docs_df, bootstrap=BootstrapConfig(rounds=1))
        )
        == first_round_spans
    )
    detected_df = find_personal_data(docs_df)
    assert collect_unvalidated_spans(detected_df) == first_round_spans | {
        ("phone", "0800 000111")
    }
    assert rows(detected_df.filter("size(spans) = 0"), "doc_id") == [(49,), (50,)]


def test_custom_seeds_bootstrap_new_kinds_and_duplicates_add_no_evidence(spark):
    texts = (
        [f"staff badge EMP-100{number}" for number in range(6)]
        + ["ping 10.0.0.1"] * 50
        + ["ping 12345678"]
    )
    badges = [("badge", f"emp-100{number}") for number in range(5)]
    seeds_df = create_small_df(
        spark, [*badges, (None, None)], "kind string, value string"
    )
    detected_df = find_personal_data(documents(spark, texts), seeds_df)
    assert collect_unvalidated_spans(detected_df) == {
        ("badge", f"EMP-100{number}") for number in range(6)
    }


def test_assigned_secrets_are_redacted_everywhere_and_seed_context_patterns(spark):
    keys = [f"made-up-{number}000-not-a-key" for number in range(7)]
    templates = [
        'token = "{}"',
        "API_KEY={}",
        "'password': '{}'",
        "Secret:\t{};",
        "passwd = {}",
        "authToken: {}",
    ]
    assignments = [
        template.format(key) for template, key in zip(templates, keys, strict=False)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "key: 12345678901234567",
        "token = your_token_goes_here",
        "key = a1234",
        "commit " + "a1" * 20,
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*assignments, *(f"sent as bearer {key}" for key in keys), *clean_texts],
        )
    )
    assert rows(extract_assigned_secrets(docs_df)) == [
        ("secret", key) for key in keys[:6]
    ]
    expected = [
        *(template.format("[SECRET]") for template in templates),
        *["sent as bearer [SECRET]"] * 7,
        *clean_texts,
    ]
    assert rows(
        redact_personal_data(docs_df, extract_assigned_secrets(docs_df)),
        "doc_id",
        "text",
    ) == list(enumerate(expected))
    assert rows(extract_assigned_secrets(documents(spark, []))) == []


def test_confidence_propagation_matches_iterative_reference(spark):
    rng = Random(15)
    config = BootstrapConfig(rounds=3, min_confidence=0.5, doubt=0.7)
    instances_by_pattern = {
        f"p{n}": {(2 * n + rng.randrange(9)) % 80 for _ in range(7)} for n in range(40)
    }
    seeds = {
        instance: (1.0, "email" if instance < 40 else "phone")
        for instance in rng.sample(range(80), 36)
    }
    instance_scores = seeds
    for _ in range(config.rounds):
        pattern_scores = {
            (pattern, kind): sum(
                instance_scores[i][0]
                for i in instances
                if i in instance_scores and instance_scores[i][1] == kind
            )
            / (len(instances) + 0.7)
            for pattern, instances in instances_by_pattern.items()
            for kind in ("email", "phone")
        }
        pattern_scores = {
            key: confidence
            for key, confidence in pattern_scores.items()
            if confidence >= 0.5
        }
        candidates = {
            (
                instance,
                1
                - math.prod(
                    1 - c
                    for (p, k), c in pattern_scores.items()
                    if k == kind and instance in instances_by_pattern[p]
                ),
                kind,
            )
            for pattern, kind in pattern_scores
            for instance in instances_by_pattern[pattern]
        }
        instance_scores = {
            instance: (confidence, kind)
            for instance, confidence, kind in sorted(candidates)
        } | seeds
    edges_df = create_small_df(
        spark,
        [(p, i) for p, instances in instances_by_pattern.items() for i in instances],
        "pattern string, instance long",
    )
    seeds_df = create_small_df(
        spark,
        [(i, kind) for i, (_, kind) in seeds.items()],
        "instance long, kind string",
    )
    instances_df, patterns_df = propagate_confidence(edges_df, seeds_df, config)
    assert len(instance_scores) > len(seeds) + 5
    assert rows(instances_df, "instance", "confidence", "kind") == [
        pytest.approx((i, *instance_scores[i])) for i in sorted(instance_scores)
    ]
    assert {
        (pattern, kind): confidence for pattern, kind, confidence in rows(patterns_df)
    } == pytest.approx(pattern_scores)


def test_rejects_pattern_with_mixed_kinds(spark):
    edges = [("pure", n) for n in (0, 1, 2, 3, 4, 5, 6, 20)] + [
        ("mixed", n) for n in (*range(14), 21)
    ]
    seeds_df = create_small_df(
        spark,
        [(n, "ip" if n < 7 else "card") for n in range(14)],
        "instance long, kind string",
    )
    instances_df, patterns_df = propagate_confidence(
        create_small_df(spark, edges, "pattern string, instance long"),
        seeds_df,
        BootstrapConfig(rounds=1),
    )
    assert rows(patterns_df) == [("pure", "ip", 0.7)]
    assert rows(
        instances_df.filter("confidence < 1"), "instance", "kind", "confidence"
    ) == [(20, "ip", 0.7)]


def test_redaction_handles_overlaps_nulls_and_duplicate_rows(spark):
    texts = [
        "é a@b.cd, é 10.0.0.1",
        "é a@b.cd, é 10.0.0.1",
        "x@10.0.0.1 and",
        f"{CARD_NUMBER}",
        None,
        "clean",
    ]
    redacted_df = redact_personal_data(
        with_conflicting_columns(documents(spark, texts, [1, 1, 1, None, 2, 3]))
    )
    assert rows(redacted_df, "doc_id", "text") == [
        (None, "[CARD]"),
        (1, "[EMAIL] and"),
        *[(1, "é [EMAIL], é [IP]")] * 2,
        (2, None),
        (3, "clean"),
    ]
    assert get_preserved_columns(redacted_df) == set(CONFLICTING_COLUMNS)
    assert rows(redact_personal_data(documents(spark, []))) == []


def reference_redact(text: str, spans: list) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.end > last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
            last_end = span.end
    return "".join(parts) + text[last_end:]


def test_redaction_matches_reference_for_any_text_length(spark):
    rng = Random(6)
    fragments = [*" \n\r.é\N{GRINNING FACE}\N{LINE SEPARATOR}", "да " * 100]
    fragments += [f" {CARD_NUMBER} ", "x@10.0.0.1 ", " +1 555 010 99"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        "é" * length + "a@b.cd" + suffix
        for length in range(248, 259)
        for suffix in ("", " end")
    ]
    texts.append("é \N{GRINNING FACE} write to a@b.cd\n" * 30_000)
    docs_df = documents(spark, texts)
    config = BootstrapConfig(rounds=1)
    detected_rows = rows(
        find_personal_data(docs_df, bootstrap=config), "doc_id", "text", "spans"
    )
    expected = [
        (doc_id, reference_redact(text, spans)) for doc_id, text, spans in detected_rows
    ]
    assert (
        rows(redact_personal_data(docs_df, bootstrap=config), "doc_id", "text")
        == expected
    )
    assert expected[-1][1] == "é \N{GRINNING FACE} write to [EMAIL]\n" * 30_000


def test_broadcast_and_shuffle_joins_produce_same_redaction(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = documents(spark, [None, "plain", "room 12", "to a@b.org"])
    expected = [(0, None), (1, "plain"), (2, "room 12"), (3, "to [EMAIL]")]
    assert rows(
        broadcast_df := redact_personal_data(docs_df)
    ) == expected and "BroadcastHashJoin" in get_final_plan(broadcast_df)
    monkeypatch.setattr("snapledger.llm.pii.BROADCAST_SPANS", 0)
    assert rows(
        shuffle_df := redact_personal_data(docs_df)
    ) == expected and "Broadcast" not in get_final_plan(shuffle_df)
