"""Quality rules from repetition: how much of a text lies in word runs and lines that it repeats.

Word runs of several lengths are hashed in numpy; a run counts as repeated when its hash occurs twice or
more in the same text. The verdict compares the share of characters inside repeated runs and lines with
a limit for each length: short runs recur in honest prose, so their limit is wider.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopgraph.llm.textbytes import Texts, mix, pieces, windows


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the verdict; shares are of the characters in words."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_words_percent: int = 30
    run_shares: dict[int, float] = field(default_factory=lambda: {5: 0.45, 10: 0.30, 20: 0.25})
    line_share: float = 0.30
    symbols_per_word: float = 0.25


_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "repeated_share double, line_share double, base_failed boolean, kept boolean")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _covered(words: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that its text has twice or more."""
    keys, first = windows(words, owner, size)
    again = first[_repeated(keys ^ mix(owner[first].astype(np.uint64), 7))]
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, again, 1)
    np.subtract.at(change, again + size, 1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: Texts, limits: QualityLimits) -> dict[str, np.ndarray]:
    """All figures of the texts of one piece, by name."""
    starts, ends = texts.words()
    owner = texts.owner(starts)
    points = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=points[1:])  # bytes that begin a code point
    chars = points[ends] - points[starts]
    per_text = lambda values: np.bincount(owner, values, texts.n).astype(np.int64)
    n_words, word_chars = np.bincount(owner, minlength=texts.n), per_text(chars)
    words = texts.hashes(starts, ends)
    n_repeat = per_text(_covered(words, owner, limits.repeat_window))

    # A line counts from its first byte to its line feed; only lines with a word can repeat.
    line_start, line_end = texts.spans(texts.data == 0x0A)
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_owner = texts.owner(line_start)
    line_key = texts.hashes(line_start, line_end) ^ mix(line_owner.astype(np.uint64), 3)
    _, first = np.unique(line_key, return_index=True)
    later = np.ones(len(line_key), bool)
    later[first] = False
    n_dup_lines = np.bincount(line_owner[later], minlength=texts.n)
    prefix = np.concatenate([[0], np.cumsum(chars)])
    line_chars = prefix[np.searchsorted(starts, line_end)] - prefix[np.searchsorted(starts, line_start)]
    share = lambda part: part / np.maximum(word_chars, 1)
    line_share = share(np.bincount(line_owner[later], line_chars[later], texts.n))

    worst = np.zeros(texts.n)
    rejected = line_share > limits.line_share
    for size, limit in limits.run_shares.items():
        run_share = share(per_text(chars * _covered(words, owner, size)))
        worst = np.maximum(worst, run_share)
        rejected |= run_share > limit
    n_symbols = texts.count(_SYMBOLS[texts.data])
    rejected |= n_symbols > limits.symbols_per_word * n_words
    failed = (n_words < limits.min_words) | (100 * n_repeat > limits.max_repeat_words_percent * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat, "repeated_share": worst, "line_share": line_share,
            "base_failed": failed, "kept": ~(failed | rejected)}


def judge_quality(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                  limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document: its id, the figures behind the verdict, and ``kept``.

    A null or empty text has no words and is not kept. Repeated rows each get their own row, rows with a
    null id too; other columns are not read. An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            found = measure(texts, limits)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["id", *found])

    return (docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
            .mapInArrow(run, f"id {kind}, {MEASURES}").withColumnRenamed("id", id_col))


def keep_good(docs: DataFrame, text: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that ``judge_quality`` keeps, all columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, text):
            yield batch.filter(pa.array(measure(texts, limits)["kept"]))

    return docs.mapInArrow(run, docs.schema)
