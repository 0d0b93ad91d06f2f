"""Parse call-log messages. Each line consists of a carriage return, HH:MM:SS, spaces and the message text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs

LINE_BREAK = "\r"

# Markers shared by the calls that write log lines and the reports that parse them.
RUN_MARKER = "USING RUN_ID: "
ERROR_CODE_MARKER = "err.code: "
ERROR_TEXT_MARKER = "err.message: "
COPY_MARKER = " COPY "
COPY_SEPARATOR = " TO "

# Patterns for object and schema events. Group 1 captures the object name, if any, and the last group the subject.
_OBJECT_SNAPSHOT_PATTERN = r"((.*)\.(.*)){}(\2_[0-9_]{{10}}\.\3_[0-9]{{6,}})"
EVENT_LINE_PATTERNS = {
    "copy": "COPY " + _OBJECT_SNAPSHOT_PATTERN.format(COPY_SEPARATOR),
    "view": "PUBLISH " + _OBJECT_SNAPSHOT_PATTERN.format(" FROM "),
    "switch": "PUBLISH SCHEMA: ()(.*)",
    "drop": "DROP TABLE: ()(.*)",
    "drop_namespace": "DROP SCHEMA: ()(.*)",
}

# Patterns and placeholders for the parts that vary between errors with the same cause; applied in order.
_TEMPLATE_REPLACEMENTS = {
    "quoted text": (r"""(?<!\w)(?:'[^']*+'|"[^"]*+"|`[^`]*+`)""", "<name>"),
    "path": (r"(?<!\S)[^\s/]*+/\S*+", "<name>"),
    "dotted name": (
        r"(?U)(?<![\w$-])[\p{L}_][\w$-]*+(?:\.[\w$-]++)++(?: \p{Lu}[\p{Lu}\d_$-]++\b)*+",
        "<name>",
    ),
    "word with a digit or underscore": (
        r"(?U)(?<![\w$-])(?=[\w$-]*\p{L})(?=[\w$-]*[\d_])[\w$-]++",
        "<name>",
    ),
    "number, date or time": (r"-?\d++(?:[.,:-]\d++)*+", "<number>"),
    "name in several pieces": (r"<name>(?:[. ]<name>)++", "<name>"),
    "white space": (r"\s++", " "),
}


def lines() -> Column:
    """Split ``message`` on carriage returns. Line feeds are not delimiters."""
    return F.split("message", LINE_BREAK)


def text_after(marker: str) -> Column:
    """Return the rest of the line after the first ``marker`` in ``message``, or null if the marker is absent."""
    remainder = F.regexp_extract("message", rf"\Q{marker}\E([^\r]*)", 1)
    return F.when(F.col("message").contains(marker), remainder)


def is_copy_line(line_col: str) -> Column:
    """Return whether ``line_col`` matches ``HH:MM:SS COPY <source> TO <target>``."""
    return F.col(line_col).rlike(
        rf"\A[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} *{COPY_MARKER}"
    ) & F.expr(f"{_separator_position_sql(line_col)} > 0")


def parse_copy_line(line_col: str) -> list[Column]:
    """Extract ``clock``, ``source_name`` and ``target_name`` from a copy line, splitting at the first separator."""
    return aliased_exprs(
        clock=f"left({line_col}, 8)",
        source_name=f"left({_copy_names_sql(line_col)}, {_separator_position_sql(line_col)} - 1)",
        target_name=f"substr({_copy_names_sql(line_col)}, {_separator_position_sql(line_col)} + {len(COPY_SEPARATOR)})",
    )


def parse_event(line_col: str) -> Column:
    """Parse ``line_col`` into a struct of ``event``, ``subject`` and ``object_name``, or null if no pattern matches."""

    def match_event(event: str, event_pattern: str) -> Column:
        line_pattern = rf"(?s)\A[0-9:]{{8}} +{event_pattern}\z"
        subject = F.regexp_extract(
            line_col, line_pattern, re.compile(event_pattern).groups
        )
        object_name = F.nullif(F.regexp_extract(line_col, line_pattern, 1), F.lit(""))
        fields = F.struct(
            F.lit(event).alias("event"),
            subject.alias("subject"),
            object_name.alias("object_name"),
        )
        return F.when(F.col(line_col).rlike(line_pattern), fields)

    return F.coalesce(
        *(
            match_event(event, event_pattern)
            for event, event_pattern in EVENT_LINE_PATTERNS.items()
        )
    )


def published_run_id() -> Column:
    """Extract the first run id logged by a refresh in ``message``, or null if there is none."""
    digits = F.regexp_extract("message", rf"{RUN_MARKER}([0-9]{{1,18}})(?![0-9])", 1)
    return digits.try_cast("bigint")


def error_template(text: Column) -> Column:
    """Normalize an error message to lowercase, with names, paths, ids and numbers replaced by placeholders."""
    for pattern, placeholder in _TEMPLATE_REPLACEMENTS.values():
        text = F.regexp_replace(text, pattern, placeholder)
    return F.lower(F.trim(text))


def _copy_names_sql(line_col: str) -> str:
    return (
        f"substr({line_col}, instr({line_col}, '{COPY_MARKER}') + {len(COPY_MARKER)})"
    )


def _separator_position_sql(line_col: str) -> str:
    return f"instr({_copy_names_sql(line_col)}, '{COPY_SEPARATOR}')"
