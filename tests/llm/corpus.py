"""Small test corpora. All texts, names and numbers are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.session import create_small_df

SYLLABLES = {
    "aa": "th ing er wh sh ou ly ed".split(),
    "bb": "sch ung ei pf tz ü keit ach".split(),
    "cc": "да не ст ов ки ра ль по".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  Two  blanks, a tab\tand a trailing one ",
    "line one.\nline two.\n\n\n  indented\r\n",
    "don't SHE'LL we've 'quoted' x'd",
    "<|endoftext|>in<|startoftext|> the <|ENDOFTEXT|> middle <s> </s> <unk> <0x0A>",
    "\N{GRINNING FACE} 日本語のテキスト ΟΔΟΣ İstanbul straße \N{LATIN SMALL LIGATURE FI}n",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE}x J\N{COMBINING CARON}, a<\N{COMBINING LONG SOLIDUS OVERLAY}",
    "a\N{NO-BREAK SPACE}  b\N{EM SPACE} \nc\N{LOWER ONE EIGHTH BLOCK} d\x85 \x1c e\x00 f",
    "12345 3.14 !!!??? ------------ aaaaaaaaaaaaaaaaa",
    "the same text",
    "the same text",
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "_key _key_hash _spans _cuts _digest _count _fields _pooled _scores _copies _language _score _original _salt "
    "key digest size node id vector score start length ids n_tokens spans lang_pred token_ids component a.b"
).split()


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return create_small_df(
        spark,
        list(zip(ids or range(len(texts)), texts, strict=True)),
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the ``CONFLICTING_COLUMNS`` that an operator preserved, asserting that column names are unique."""
    assert len(df.columns) == len(set(df.columns))
    return {name for name, value in df.first().asDict().items() if value == "mine"}
