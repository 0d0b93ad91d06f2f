"""Repair conversation structure with minimum-cost edits; see :mod:`snapledger.llm.edit_lattice`.

Edits are computed on content hashes, and the text is joined back only at the end. Long conversations are split into
segments (the ``stretch`` column) that are searched independently, once per pair of entry and exit states. The same
search then selects the cheapest chain of those paths (the ``passages`` column), so the result matches a single search
over the whole conversation.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from snapledger.functions.sql import aliased_exprs
from snapledger.llm import edit_lattice
from snapledger.llm.edit_lattice import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    Transition,
)
from snapledger.llm.frames import column, spool, text_or_empty
from snapledger.llm.runtime import prepare_workers
from snapledger.llm.words import WHITE_SPACE
from snapledger.operators.skew import join_lookup

ROWS_PER_SEGMENT = 1 << 14
# Ties on turn and role are broken by a text prefix of this length, which bounds the sort key size, and then by hash.
_SORTED_CHARACTERS = 64
_DIGESTS_PER_BATCH = 10_000
_SEGMENT_PATHS_SCHEMA = "array<struct<label string, cost long, source int, target int>>"


@dataclass(frozen=True)
class RepairResult:
    """The edits selected by :func:`repair_conversations` and the rows they apply to."""

    _rows: DataFrame
    _lines: DataFrame
    _stretches: DataFrame

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with fault counts, the repair ``cost`` and the edit codes as ``audit``.

        ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count rows by their first
        fault; ``illegal`` counts role transitions other than system-user, user-assistant and assistant-user.
        """
        gap_count_expr = (
            "coalesce(try_subtract(max(turn), min(turn)) - count(DISTINCT turn) + 1, 0)"
        )
        gaps_df = self._lines.groupBy("conversation").agg(
            *aliased_exprs(gaps=gap_count_expr)
        )
        parts_expr = "sort_array(collect_list(struct(stretch, initials, translate(script, 'sua-', '') AS audit)))"
        faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
        count_exprs = {
            name: f"sum(length(faults) - length(replace(faults, '{fault}')))"
            for name, fault in faults.items()
        }
        return (
            self._stretches.groupBy("conversation")
            .agg(*aliased_exprs(**count_exprs, cost="sum(cost)", parts=parts_expr))
            .join(gaps_df, "conversation")
            .selectExpr("*", "array_join(parts.initials, '') AS initials")
            .selectExpr(
                "conversation.conv_id",
                "gaps",
                *faults,
                "length(initials) - 1L - regexp_count(initials, 's(?=u)|u(?=a)|a(?=u)') AS illegal",
                "cost",
                "array_join(parts.audit, '') AS audit",
            )
        )

    def edits(self) -> DataFrame:
        """Return one row per ``edit`` (K, R, D or I) with ``conv_id``, the original ``turn`` and resulting ``role``.

        ``place`` increases monotonically within a conversation but is not consecutive.
        """
        return self._edits().drop("content")

    def turns(self) -> DataFrame:
        """Return the repaired conversations: all :meth:`edits` except deletions, with each turn's ``text``."""
        edits_df = self._edits()
        texts_df = self._rows.select("content", "text").dropDuplicates(["content"])
        inserted_df = edits_df.where("edit = 'I'").withColumn("text", F.lit(""))
        return (
            edits_df.where("edit IN ('K', 'R')")
            .join(texts_df, "content")
            .unionByName(inserted_df)
            .drop("content")
        )

    def _edits(self) -> DataFrame:
        row_edits_expr = "posexplode(regexp_extract_all(script, '(?:I.)*[DKR].|(?:I.)+', 0)) AS (row, steps)"
        return (
            self._stretches.selectExpr("conversation", "rows", row_edits_expr)
            .selectExpr(
                "conversation",
                "rows[0].line + row AS line",
                "get(rows, row) AS original",
                "steps",
            )
            .selectExpr(
                "*", "posexplode(regexp_extract_all(steps, '..', 0)) AS (step, letters)"
            )
            .selectExpr(
                "conversation.conv_id",
                "3 * line + step AS place",
                "left(letters, 1) AS edit",
                "if(letters LIKE 'I_', NULL, original.turn) AS turn",
                """CASE WHEN letters LIKE 'K_' THEN original.role WHEN letters LIKE '_u' THEN 'user'
                        WHEN letters LIKE '_a' THEN 'assistant' END AS role""",
                "original.content",
            )
        )


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    stretch_rows: int = ROWS_PER_SEGMENT,
    id_column: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation well formed; ties go to the smallest audit string.

    A row is *blank* if it is empty or all whitespace, else a *duplicate* if its role and text appeared earlier in the
    conversation, else *truncated* unless it ends in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted.
    Roles are identified by their first letter. Inserted turns have empty text.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and rows
    with a null id form one conversation. Other columns are ignored, and empty input produces empty results.
    """
    rows_df = turns_df.select(
        F.struct(column(id_column).alias("conv_id")).alias("conversation"),
        column(turn).cast("long").alias("turn"),
        text_or_empty(role).alias("role"),
        text_or_empty(text).alias("text"),
    ).withColumn(
        "content",
        F.expr(
            "unhex(left(sha2(concat(to_json(struct(conversation, role)), text), 256), 32))"
        ),
    )
    lines_df = spool(
        _add_line_numbers(rows_df).withColumn(
            "stretch", F.expr(f"line div {stretch_rows:d}")
        ),
        "turns",
    )
    prepare_workers(turns_df.sparkSession)
    return RepairResult(
        rows_df,
        lines_df,
        _select_segment_paths(
            spool(_search_segment_paths(_stretches(lines_df), costs), "stretches")
        ),
    )


def transcript_digests(turns_df: DataFrame) -> DataFrame:
    """Return the ``sha256`` of the newline-joined ``role:text`` lines per ``conv_id`` of :meth:`RepairResult.turns`.

    The hash is order-dependent, so each conversation is streamed through a single task in constant memory.
    """
    schema = (
        StructType([turns_df.schema["conv_id"]]).add("sha256", "string").toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        lines = (
            line
            for batch in batches
            for line in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, conv_lines in groupby(lines, itemgetter(0)):
            digest = hashlib.sha256(next(conv_lines)[1])
            for _, line in conv_lines:
                digest.update(b"\n" + line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH)
        )

    lines_df = turns_df.selectExpr(
        "conv_id", "place", "binary(concat(role, ':', text)) AS line"
    )
    sorted_df = lines_df.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return sorted_df.drop("place").mapInArrow(hash_partition, schema)


def _add_line_numbers(df: DataFrame) -> DataFrame:
    """Flag faults, drop the text, sort, and add an increasing ``line`` number that is consecutive per partition."""
    fault = (
        F.when(~F.col("text").rlike(f"[^{WHITE_SPACE}]"), BLANK)
        .when(~F.col("text").rlike(rf"[.!?][{WHITE_SPACE}]*+\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    # Including the source partition id lets range partitioning split a long run of identical rows.
    sort_columns = {
        "opening": F.substring("text", 1, _SORTED_CHARACTERS),
        "origin": F.spark_partition_id(),
    }
    return (
        df.withColumns({"fault": fault, **sort_columns})
        .drop("text")
        .orderBy("conversation.conv_id", "turn", "role", "opening", "content", "origin")
        .drop(*sort_columns)
        .withColumn("line", F.monotonically_increasing_id())
    )


def _stretches(lines_df: DataFrame) -> DataFrame:
    """Return one row per segment with its ``rows``, their ``initials`` and ``faults``, and first/last flags."""
    duplicates_df = (
        lines_df.groupBy("content")
        .agg(*aliased_exprs(earliest="min(line)", latest="max(line)"))
        .where("earliest < latest")
    )
    fault = F.expr(f"if(fault <> '{BLANK}' AND line > earliest, '{DUPLICATE}', fault)")
    bounds_df = (
        lines_df.groupBy("conversation")
        .agg(*aliased_exprs(first="min(stretch)", last="max(stretch)"))
        .where("first < last")
    )
    initial_expr = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
    segments_df = (
        join_lookup(lines_df, duplicates_df, ["content"])
        .withColumn("fault", fault)
        .groupBy("conversation", "stretch")
        .agg(
            *aliased_exprs(
                rows=f"sort_array(collect_list(struct(line, turn, role, content, fault, {initial_expr})))"
            )
        )
    )
    return join_lookup(segments_df, bounds_df, ["conversation"]).select(
        "conversation",
        "stretch",
        "rows",
        *aliased_exprs(
            initials="array_join(rows.initial, '')",
            faults="array_join(rows.fault, '')",
            is_first="coalesce(stretch = first, true)",
            is_last="coalesce(stretch = last, true)",
        ),
    )


def _search_segment_paths(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_SEGMENT_PATHS_SCHEMA))

    def search(
        initials: pa.Array, faults: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        # Cache the results, since most conversations share one of a few role and fault patterns.
        find_paths = cache(partial(edit_lattice.passages, costs=costs))
        input_columns = (
            values.to_pylist() for values in (initials, faults, is_first, is_last)
        )
        return pa.array(map(find_paths, *input_columns), arrow_type)

    return segments_df.withColumn(
        "passages",
        F.arrow_udf(search, _SEGMENT_PATHS_SCHEMA)(
            "initials", "faults", "is_first", "is_last"
        ),
    )


def _select_segment_paths(segments_df: DataFrame) -> DataFrame:
    """Add each segment's ``script`` and ``cost`` along the shortest path through its conversation.

    This search needs only a few numbers per segment. Candidate paths are sorted by script, so their indices break ties.
    """

    def select_paths(conversations: pa.Array) -> pa.Array:
        lattices = (
            [
                [Transition(i, **edge) for i, edge in enumerate(edges)]
                for edges in conv.as_py()
            ]
            for conv in conversations
        )
        paths = (
            edit_lattice.find_shortest_path(
                layers, edit_lattice.START, edit_lattice.END
            )
            for layers in lattices
        )
        return pa.array(
            [[edge.label for edge in path] for path in paths], pa.list_(pa.int32())
        )

    edges_expr = "transform(passages, p -> struct(p.cost AS cost, p.source AS source, p.target AS target)) AS ways"
    choices_df = (
        segments_df.where("NOT (is_first AND is_last)")
        .groupBy("conversation")
        .agg(
            *aliased_exprs(
                chain=f"sort_array(collect_list(struct(stretch, {edges_expr})))"
            )
        )
        .select(
            "conversation",
            "chain.stretch",
            F.arrow_udf(select_paths, "array<int>")("chain.ways").alias("choice"),
        )
        .selectExpr("conversation", "inline(arrays_zip(stretch, choice))")
    )
    path_expr = "passages[coalesce(choice, 0)]"
    joined_df = segments_df.join(choices_df, ["conversation", "stretch"], "left")
    return joined_df.select(
        "*", *aliased_exprs(script=f"{path_expr}.label", cost=f"{path_expr}.cost")
    )
