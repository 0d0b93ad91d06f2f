"""Detect and redact PII with bootstrapped contextual extraction, using only DataFrame functions.

*Seeds* are validated matches of four strict formats. Every other token that looks like an identifier is a *candidate*.
The words around each mention form lexical *patterns*, which are linked to *instances* (the distinct values) in a
corpus-wide bipartite graph. Confidence is then propagated iteratively, as in Snowball (Agichtein and Gravano, 2000):
a pattern is trusted if most of its instances are labeled with the same kind, and candidates that match trusted
patterns are labeled in turn. This detects, for example, a phone number with no country code after "call me at".
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs, unique_column_name
from snapledger.llm.frames import column, row_key, spool, text_or_empty
from snapledger.operators.skew import max_by_key, join_lookup

BROADCAST_SPANS = 500_000
_PREFILTER_PATTERN = "[0-9@]"


class PiiFormat(NamedTuple):
    """A PII format: a required substring ``hint``, a regex ``pattern``, and a SQL predicate ``valid`` on ``value``."""

    hint: str
    pattern: str
    valid: str


_DIGITS = "regexp_extract_all(value, '[0-9]', 0)"
_LUHN_TERMS = f"transform(reverse({_DIGITS}), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 % 10 + int(d >= '5')))"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on arbitrarily long runs.
PII_FORMATS = {
    "email": PiiFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": PiiFormat(
        ".",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": PiiFormat(
        "",
        r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        f"aggregate({_LUHN_TERMS}, 0, (sum, term) -> sum + term) % 10 = 0",
    ),
    "phone": PiiFormat(
        "+", r"\+[0-9][ ().0-9-]+[0-9]", f"size({_DIGITS}) BETWEEN 8 AND 15"
    ),
}
# Matches colon-separated hex groups, digit groups, or a word containing a digit or an at sign.
_CANDIDATE_FORMAT = PiiFormat(
    "",
    r"(?<![\p{L}\p{N}._%+@-])(?:[0-9A-Fa-f]{1,4}+(?::{1,2}[0-9A-Fa-f]{1,4}+){3,}+"
    r"|[(+]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+|(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9])"
    r"[A-Za-z0-9]*+(?:[._%+@-][A-Za-z0-9]++)*+",
    f"length(value) >= 6 AND (contains(value, '@') OR size({_DIGITS}) >= 4)",
)
# Suffixes of the names that hold credentials in code and configuration files.
CREDENTIAL_NAMES = ("token", "secret", "password", "passwd", "key")
_ASSIGNED_VALUE_PATTERN = (
    r"""["']?[ \t]*+[=:][ \t]*+["']?([A-Za-z0-9]++(?:[._%+-][A-Za-z0-9]++)*+)"""
)
_CONTEXT_CHARACTERS, _CHUNK_CHARACTERS = 60, 256
_SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string, confidence: double, validated: boolean>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for confidence propagation.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind, divided by its total
    instance count plus the smoothing term ``doubt``. Patterns scoring at least ``min_confidence`` are trusted. An
    instance's confidence is the probability that at least one of its trusted patterns is correct. Propagation stops
    when no new instances are found, or after ``rounds`` iterations.
    """

    rounds: int = 4
    min_confidence: float = 0.6
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    output_column: str = "spans",
) -> DataFrame:
    """Add a column with the PII spans in each document's full text, ordered by position.

    Each span has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``confidence``, and a
    ``validated`` flag that is set if it matches one of the ``PII_FORMATS``. Validated spans of different kinds may
    overlap; discovered spans never overlap another span. ``seeds`` (``kind``, ``value``) supplies additional known
    identifiers, which are matched case-insensitively and may introduce new kinds.

    Null or empty text yields no spans. All rows are preserved, including those with null or duplicate ids. Duplicate
    texts add no evidence, since each instance counts once. Ties between kinds go to the last in alphabetical order.
    An existing column named ``output_column`` is overwritten.
    """
    spans_column = unique_column_name(docs, "_spans")
    spans = _detect_spans(docs, seeds, bootstrap, id_column, text_column)
    joined = _attach_sorted_items(
        docs, row_key(id_column, text_column), spans, spans_column
    )
    return joined.withColumn(
        output_column, F.coalesce(spans_column, F.array().cast(_SPANS_SCHEMA))
    ).drop(spans_column)


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    A span contained in an earlier one gets no placeholder. Null texts and all other columns are unchanged. The cost
    per text is proportional to its length plus its span count. Up to ``BROADCAST_SPANS`` spans use a broadcast join.
    Above that threshold, only texts containing a digit or an ``@`` are shuffled.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.coalesce(F.max("end").over(preceding_window), F.lit(0)).alias(
        "reached"
    )
    spans = _detect_spans(docs, seeds, bootstrap, id_column, text_column).select(
        "key", "start", "end", "kind", prev_max_end
    )
    spans = spool(spans.filter("end > reached"), "spans")
    spans_column = unique_column_name(docs, "_cuts")
    join_key = row_key(id_column, text_column)
    if spans.count() <= BROADCAST_SPANS:
        joined = _attach_sorted_items(
            docs, join_key, spans, spans_column, broadcast=True
        )
    else:
        may_contain_pii = text_or_empty(text_column).rlike(_PREFILTER_PATTERN)
        clean_docs = docs.filter(~may_contain_pii).withColumn(spans_column, F.lit(None))
        joined = _attach_sorted_items(
            docs.filter(may_contain_pii), join_key, spans, spans_column
        ).union(clean_docs)
    masked = F.when(F.isnull(spans_column), column(text_column)).otherwise(
        _mask_spans(column(text_column), F.col(spans_column))
    )
    return joined.withColumn(text_column, masked).drop(spans_column)


def extract_assigned_secrets(
    docs: DataFrame, text_column: str = "text", min_length: int = 16
) -> DataFrame:
    """Extract seeds of kind ``secret`` from assignments such as ``api_key = "..."``, one row per mention.

    The name must end in one of ``CREDENTIAL_NAMES``. The value must have at least ``min_length`` characters, including
    a letter and four digits, which excludes prose and placeholders. Null and empty texts yield no rows. When passed as
    ``seeds``, the values are detected wherever else they occur, and their contexts are learned as patterns. As with
    any candidate, a value ends at a slash.
    """
    assignment_pattern = f"(?i:{'|'.join(CREDENTIAL_NAMES)}){_ASSIGNED_VALUE_PATTERN}"
    texts = docs.select(text_or_empty(text_column).alias("text")).filter(
        F.col("text").rlike(_PREFILTER_PATTERN)
    )
    values = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(assignment_pattern), 1)).alias(
            "value"
        )
    )
    likely_secrets = values.filter(
        f"length(value) >= {min_length:d} AND value RLIKE '[A-Za-z]' AND {_CANDIDATE_FORMAT.valid}"
    )
    return likely_secrets.select(F.lit("secret").alias("kind"), "value")


def propagate_confidence(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> tuple[DataFrame, DataFrame]:
    """Propagate confidence from ``seeds`` (``instance``, ``kind``) along ``edges`` (``pattern``, ``instance``).

    Returns the labeled instances and the trusted patterns, each with ``kind`` and ``confidence``. Every step is an
    aggregation or a many-to-one join, so frequent words and values do not cause task skew.
    """
    if (
        bootstrap.rounds < 1
        or bootstrap.doubt <= 0
        or not 0.5 <= bootstrap.min_confidence <= 1
    ):
        raise ValueError(
            "rounds and doubt must be positive, and min_confidence between 0.5 and 1"
        )
    edges = edges.select("pattern", "instance").distinct()
    degrees = edges.groupBy("pattern").agg(*aliased_exprs(degree="count(*)"))
    eligible_patterns = degrees.filter(
        f"degree / (degree + {bootstrap.doubt}D) >= {bootstrap.min_confidence}D"
    )
    edges = spool(
        join_lookup(edges, eligible_patterns, ["pattern"], "inner"), "patterns"
    )
    seeds = spool(
        seeds.groupBy("instance").agg(
            *aliased_exprs(kind="max(kind)", confidence="1D")
        ),
        "seeds",
    )
    labeled, labeled_count = seeds, seeds.count()
    for _ in range(bootstrap.rounds):
        support = join_lookup(edges, labeled, ["instance"], "inner").groupBy(
            "pattern", "kind"
        )
        pattern_scores = support.agg(
            *aliased_exprs(
                confidence=f"round(sum(confidence) / (max(degree) + {bootstrap.doubt}D), 9)"
            )
        )
        trusted_patterns = pattern_scores.filter(
            F.col("confidence") >= bootstrap.min_confidence
        )
        votes = join_lookup(edges, trusted_patterns, ["pattern"], "inner").groupBy(
            "instance", "kind"
        )
        instance_scores = votes.agg(
            *aliased_exprs(
                confidence="round(least(-expm1(sum(log1p(-confidence))), 0.999999), 9)"
            )
        )
        labeled = spool(
            max_by_key(
                seeds.unionByName(instance_scores), ["instance"], ["confidence", "kind"]
            ),
            "instances",
        )
        if labeled_count == (labeled_count := labeled.count()):
            break
    return labeled, trusted_patterns


def _detect_spans(
    docs: DataFrame,
    seeds: DataFrame | None,
    bootstrap: BootstrapConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per validated or discovered span, with the document ``key`` and the span fields."""
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    mentions = spool(_extract_mentions(texts), "mentions")
    validated = mentions.filter("kind IS NOT NULL").selectExpr(
        "*", "1D AS confidence", "true AS validated"
    )
    seed_instances = validated.select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.unionByName(
            seeds.dropna(subset=["kind", "value"]).select(
                _hash_instance("value"), "kind"
            )
        )
    edges = mentions.select("instance", F.explode("patterns").alias("pattern"))
    instances, _ = propagate_confidence(edges, seed_instances, bootstrap)
    discovered = join_lookup(
        mentions.filter("kind IS NULL").drop("kind"), instances, ["instance"], "inner"
    )
    spans = validated.unionByName(discovered.withColumn("validated", F.lit(False)))
    return spans.select("key", "start", "end", "kind", "confidence", "validated")


def _attach_sorted_items(
    docs: DataFrame,
    doc_key: Column,
    items: DataFrame,
    output_column: str,
    broadcast: bool = False,
) -> DataFrame:
    """Add a sorted array of the ``items`` whose ``key`` matches ``doc_key``, or null if there are none."""
    key_column = unique_column_name(docs, "_key")
    item = F.struct(*items.drop("key").columns)
    items_by_key = items.groupBy(F.col("key").alias(key_column)).agg(
        F.sort_array(F.collect_list(item)).alias(output_column)
    )
    return join_lookup(
        docs.withColumn(key_column, doc_key),
        F.broadcast(items_by_key) if broadcast else items_by_key,
        [key_column],
    ).drop(key_column)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder, keeping the text from ``reached`` to ``start`` and after the last span.

    ``substring`` scans its input from the beginning, so each substring is taken from only the chunks it overlaps.
    """

    def build_masked_text(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk_indices = F.sequence(
                *(
                    F.floor(offset / _CHUNK_CHARACTERS).cast("int")
                    for offset in (start, end)
                )
            )
            chunk_text = F.concat_ws(
                "", F.transform(chunk_indices, lambda index: F.get(chunks, index))
            )
            return F.substring(chunk_text, start % _CHUNK_CHARACTERS + 1, end - start)

        def mask_span(span: Column) -> Column:
            return F.concat(
                slice_text(span["reached"], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        return F.concat_ws(
            "",
            F.transform(spans, mask_span),
            slice_text(F.element_at(spans, -1)["end"], F.length(text)),
        )

    # Wrap the chunks in a single-element array so ``build_masked_text`` can reuse them without re-splitting the text.
    text_chunks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0
    )
    return F.transform(F.array(text_chunks), build_masked_text)[0]


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per seed or candidate mention.

    The columns are ``key``, ``start``, ``end``, ``kind`` (null for candidates), ``instance`` and ``patterns``.
    """
    match_arrays = F.array(
        *(
            _find_format_matches(kind, pii_format)
            for kind, pii_format in [*PII_FORMATS.items(), (None, _CANDIDATE_FORMAT)]
        )
    )
    matches = (
        texts.filter(F.col("text").rlike(_PREFILTER_PATTERN))
        .select("key", F.inline(F.flatten(match_arrays)))
        .distinct()
    )

    # End offsets are a running sum of gap and match lengths, so invalid matches must be counted before being dropped.
    running_window = (
        Window.partitionBy("key", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.repartition("key").withColumn(
        "end", F.sum(F.col("gap") + F.length("value")).over(running_window)
    )
    validation_cases = " ".join(
        f"WHEN '{kind}' THEN {pii_format.valid}"
        for kind, pii_format in PII_FORMATS.items()
    )
    with_offsets = with_offsets.selectExpr("*", "end - length(value) AS start")
    valid_matches = with_offsets.filter(
        f"CASE kind {validation_cases} ELSE {_CANDIDATE_FORMAT.valid} END"
    )

    is_seed = F.col("kind").isNotNull()
    doc_window = Window.partitionBy("key")
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    mentions = valid_matches.withColumn("on_seed", overlaps_seed).filter(
        is_seed | ~F.col("on_seed")
    )
    return mentions.select(
        "key",
        "start",
        "end",
        "kind",
        _hash_instance("value"),
        _context_patterns().alias("patterns"),
    )


def _find_format_matches(kind: str | None, pii_format: PiiFormat) -> Column:
    """Return the matches of one format in ``text``, each with its preceding gap length and surrounding context."""
    values = F.regexp_extract_all("text", F.lit(pii_format.pattern), 0)

    def build_match_structs(gaps: Column) -> Column:
        next_gaps = F.slice(gaps, 2, F.size(gaps))
        zipped = F.arrays_zip(
            values.alias("value"), gaps.alias("before"), next_gaps.alias("after")
        )
        return F.transform(
            F.slice(zipped, 1, F.size(gaps) - 1),
            lambda match, index: F.struct(
                F.lit(kind).cast("string").alias("kind"),
                index.alias("number"),
                match["value"].alias("value"),
                F.length(match["before"]).alias("gap"),
                F.right(match["before"], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(match["after"], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    # Wrap the gaps in a single-element array so ``build_match_structs`` can reuse them without re-splitting the text.
    gaps = F.when(
        F.col("text").contains(pii_format.hint),
        F.array(F.split("text", pii_format.pattern)),
    ).otherwise(F.array())
    return F.flatten(
        F.transform(
            F.filter(gaps, lambda parts: F.size(parts) > 1), build_match_structs
        )
    )


def _context_patterns() -> Column:
    """Build a mention's context patterns within its line: one or two words before, two after, and one on each side."""

    def tokenize(context: Column, token_pattern: str) -> Column:
        normalized = F.regexp_replace(
            F.regexp_replace(F.lower(context), r"\p{N}+", "0"), r"\s+", " "
        )
        return F.regexp_extract_all(normalized, F.lit(token_pattern), 0)

    tokens_before = tokenize(
        F.substring_index("before", "\n", -1), r"[\p{L}0]+[^\p{L}0]*"
    )
    tokens_after = tokenize(F.substring_index("after", "\n", 1), r"[^\p{L}0]*[\p{L}0]+")
    far_left, left = (
        F.try_element_at(tokens_before, F.lit(index)) for index in (-2, -1)
    )
    right, far_right = (
        F.try_element_at(tokens_after, F.lit(index)) for index in (1, 2)
    )
    slot = F.lit("X")
    contexts = [
        (left, slot),
        (far_left, left, slot),
        (slot, right, far_right),
        (left, slot, right),
    ]
    return F.array_compact(F.array(*(F.concat(*context) for context in contexts)))


def _hash_instance(value_column: str) -> Column:
    """Hash the lowercased value so that raw PII values are not stored in tables in the shared folder."""
    return F.xxhash64(F.lower(value_column)).alias("instance")
