"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into consecutive windows of ``WINDOW_BYTES``, so texts of any length fit the same array shape. The
network predicts a language distribution for every byte, and these are mean-pooled into the document's distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import unique_column_name
from snapledger.llm.arrays import flatten_bytes, list_array, sizes_to_offsets
from snapledger.llm.frames import column, text_or_empty, utf8
from snapledger.llm.gru import PAD, Network, fit
from snapledger.llm.runtime import map_slices

UNDETERMINED = "und"
WINDOW_BYTES = 64

_TRAINING_WINDOWS, _LABELLING_WINDOWS = 64, 768
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each class. Model size is independent of the amount of data."""

    languages: tuple[str, ...]
    network: Network | None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        rows_per_language: int = 500,
        sample_rows: int = 50_000,
        windows_per_text: int = 16,
        hidden: int = 8,
        steps: int = 250,
        text: str = "text",
        label: str = "lang",
    ) -> Self:
        """Train on at most ``rows_per_language`` texts per language and ``sample_rows`` texts in total.

        Rows are sampled from the whole input by text hash, so row order and duplicates do not affect the sample. Each
        sampled text contributes ``windows_per_text`` windows, spread over its full length. Rows with no label or no
        letters are skipped; if no rows remain, the model has no languages. The defaults for ``hidden`` and ``steps``
        suit a handful of languages; increase them for more.
        """
        sample = sample_training_windows(
            docs, rows_per_language, sample_rows, windows_per_text, text, label
        )
        if not sample:
            return cls((), None)
        languages = tuple(sorted({language for language, _ in sample}))
        rng = np.random.default_rng(0)
        network = Network.random(hidden, len(languages), rng)
        fit(
            network,
            _training_batches(sample, rng),
            np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist(),
        )
        return cls(languages, network)

    def identify(
        self,
        docs: DataFrame,
        text: str = "text",
        language: str = "lang_pred",
        score: str = "score",
    ) -> DataFrame:
        """Add each document's most probable ``language``, and its probability as ``score``.

        A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
        Ties go to the first language in sorted order. All rows are preserved, including duplicates, and existing
        columns with either output name are overwritten. No shuffle is required.
        """
        if self.network is None:
            return docs.withColumns({language: F.lit(UNDETERMINED), score: F.lit(0.0)})
        # A generator expression keeps inference in one plan node; a filter on a plain column would evaluate it twice.
        probs_col = unique_column_name(docs, "_pooled")
        has_letter = text_or_empty(text).rlike(r"\p{L}")
        pooled = F.explode(
            F.array(
                map_slices(docs.sparkSession, self.pool, utf8(text), "array<double>")
            )
        )
        best = F.element_at(
            F.lit(list(self.languages)),
            F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
        )
        predictions = {
            language: F.when(has_letter, best).otherwise(UNDETERMINED),
            score: F.when(has_letter, F.array_max(probs_col)).otherwise(0.0),
        }
        return (
            docs.withColumn(probs_col, pooled).withColumns(predictions).drop(probs_col)
        )

    def label_bytes(
        self, docs: DataFrame, text: str = "text", output_col: str = "byte_languages"
    ) -> DataFrame:
        """Add, for each UTF-8 byte of the text, the index of its most probable language in ``languages``."""
        if self.network is None:
            raise ValueError("the model knows no language")
        return docs.withColumn(
            output_col,
            map_slices(docs.sparkSession, self._labels, utf8(text), "array<smallint>"),
        )

    def pool(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Mean-pool the per-byte language distributions of each text. Empty texts get all zeros."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, windows in _iter_window_batches(texts):
            np.add.at(
                sums, text_indices, self.network.probabilities(windows).sum(axis=0).T
            )
        return list_array(sums / sums.sum(axis=1, keepdims=True).clip(0.5))

    def _labels(self, texts: pa.BinaryArray) -> pa.ListArray:
        labels = [
            self.network.probabilities(batch).argmax(axis=1).T[batch.T != PAD]
            for _, batch in _iter_window_batches(texts)
        ]
        return pa.ListArray.from_arrays(
            flatten_bytes(texts)[1], np.concatenate([[], *labels]).astype(np.int16)
        )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any) with a score of at least ``min_score``."""
    language = unique_column_name(docs, "_language")
    score = unique_column_name(docs, "_score")
    predicate = F.col(language).isin(
        list(model.languages) if wanted is None else wanted
    ) & (F.col(score) >= min_score)
    return (
        model.identify(docs, text, language, score)
        .filter(predicate)
        .drop(language, score)
    )


def sample_training_windows(
    docs: DataFrame,
    per_language: int,
    most: int,
    per_text: int,
    text: str = "text",
    label: str = "lang",
) -> list[tuple[str, bytes]]:
    """Return a sorted sample of ``(label, window)`` pairs for :meth:`LanguageModel.train`.

    Texts are hashed into ``per_language`` buckets, and an aggregation keeps the text with the minimum hash per bucket
    and language. Each text is split into ``per_text`` equal segments, and a window starts at a hashed offset in each.
    """
    labelled = docs.filter(
        column(label).isNotNull() & text_or_empty(text).rlike(r"\p{L}")
    )
    hashed = labelled.select(
        column(label).cast("string").alias("label"), utf8(text).alias("text")
    )
    hashed = hashed.selectExpr(
        "*", "xxhash64(text) AS hash", "bigint(length(text)) AS size"
    )
    start_sql = (
        f"int(1 + (part * size + pmod(xxhash64(hash, part), size)) div {per_text:d})"
    )
    windows_sql = f"transform(sequence(0, {per_text - 1:d}), part -> substring(text, {start_sql}, {WINDOW_BYTES}))"
    buckets = hashed.groupBy("label", F.pmod("hash", per_language).alias("slot"))
    rows = (
        buckets.agg(F.expr(f"min_by({windows_sql}, hash) AS windows"))
        .orderBy("slot", "label")
        .take(most)
    )
    return sorted((row.label, bytes(window)) for row in rows for window in row.windows)


def _training_batches(
    sample: list[tuple[str, bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches of windows from a sorted sample indefinitely, sampling languages uniformly."""
    data, offsets = flatten_bytes(
        pa.array([window for _, window in sample], pa.binary())
    )
    class_offsets = sizes_to_offsets(
        np.unique(np.array([label for label, _ in sample], object), return_counts=True)[
            1
        ]
    )
    while True:
        classes = rng.integers(len(class_offsets) - 1, size=_TRAINING_WINDOWS)
        indices = rng.integers(class_offsets[classes], class_offsets[classes + 1])
        yield _extract_padded_windows(
            data, offsets[indices], offsets[indices + 1]
        ), classes


def _iter_window_batches(
    texts: pa.BinaryArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text indices, windows)`` batches covering every window of every text, in order."""
    data, offsets = flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_idx] + WINDOW_BYTES * (
        np.arange(len(text_idx)) - sizes_to_offsets(window_counts)[text_idx]
    )
    for batch_start in range(0, len(text_idx), _LABELLING_WINDOWS):
        batch = slice(batch_start, batch_start + _LABELLING_WINDOWS)
        yield text_idx[batch], _extract_padded_windows(
            data, starts[batch], offsets[text_idx[batch] + 1]
        )


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.int16(PAD))
