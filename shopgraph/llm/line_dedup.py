"""Lines that repeat across a corpus, up to a few edits, by a segment-partition join.

A line within k edits of another one has one of the other's k + 1 equal segments unchanged, at a place that
the two lengths and k narrow down to a few. Every line therefore enters one bucket for each of its segments
and for each substring that could be a segment of a line of its own length or up to k shorter. Lines that
meet are compared by an edit distance that keeps only the band of cells within k of the diagonal, as bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.llm.buckets import rows_of, similar_components
from shopgraph.llm.textbytes import Texts, mix, pieces
from shopgraph.session import Scratch

# A line has one edit for so many bytes.
BYTES_PER_EDIT = 16
# Lines that a task remembers, so that it hands on a frequent one only once.
SEEN_LINES = 1_000_000


def within_edits(left: str, right: str, k: int) -> bool:
    """Whether two texts are at most ``k`` edits apart.

    Bit t of column j stands for row j - k + t. The distance is followed along the lowest diagonal of the
    band until it reaches the last row, and then along that row.
    """
    if len(left) > len(right):
        left, right = right, left
    if len(right) - len(left) > k:
        return False
    start = 0
    while start < len(left) and left[start] == right[start]:
        start += 1
    end = 0
    while end < len(left) - start and left[-1 - end] == right[-1 - end]:
        end += 1
    left, right = left[start:len(left) - end], right[start:len(right) - end]
    m = len(right)
    if not left or m <= k:
        return m <= k
    places: dict[str, int] = {}
    for i, char in enumerate(right):
        places[char] = places.get(char, 0) | 1 << i
    full = (1 << 2 * k + 1) - 1
    rise, fall, distance = full & ~((1 << k) - 1), 0, k
    for j, char in enumerate(left, 1):
        same = places.get(char, 0)
        same = (same >> j - k - 1 if j > k else same << k + 1 - j) & full
        diagonal = ((((same & rise) + rise) ^ rise) | same | fall) & full
        up, down = fall | (full & ~(diagonal | rise)), diagonal & rise
        if j <= m - k:
            distance += not diagonal >> 2 * k & 1
        else:
            row = m - j + k
            distance += (up >> row & 1) - (down >> row & 1)
        if distance > 2 * k:  # each column that is left can lower it by one in the last k columns only
            return False
        rise, fall = down | (full & ~(diagonal >> 1 | up)), diagonal >> 1 & up
    return distance <= k


def same_letters(lines: list[bytes], k: int) -> Callable[[int], np.ndarray]:
    """A quick test for lines within ``k`` edits of one of them: an edit changes at most two byte counts by one."""
    counts = np.stack([np.bincount(np.frombuffer(line, np.uint8) & 31, minlength=32) for line in lines]).astype(np.int32)
    return lambda i: np.abs(counts - counts[i]).sum(axis=1) <= 2 * k


def edit_budget(length: np.ndarray | int, max_edits: int) -> np.ndarray | int:
    """Edits that a line of so many bytes may have: one for each ``BYTES_PER_EDIT``, since a few make another word of a short line."""
    return np.minimum(length // BYTES_PER_EDIT, max_edits)


def segment_keys(texts: Texts, starts: np.ndarray, ends: np.ndarray, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of lines and the line of each: a hash of segment length, number, line length and substring.

    Positions are bytes. The shorter line of a pair, of n bytes with a budget of k edits, has k + 1 segments, the
    last n % (k + 1) one longer. The longer one looks for each of them at the few places that k edits leave.
    """
    keys, lines = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for k in range(1, max_edits + 1):
        for shorter in range(k + 1):
            mine = np.flatnonzero(edit_budget(ends - starts - shorter, max_edits) == k)
            begins, stops = starts[mine], ends[mine]
            n = stops - begins - shorter
            size, longer = n // (k + 1), n % (k + 1)
            for i in range(k + 1):
                long_before = np.maximum(i - (k + 1 - longer), 0)
                place, width = i * size + long_before, size + (i >= k + 1 - longer)
                for shift in range(max(-i, shorter - (k - i)), min(i, shorter + (k - i)) + 1):
                    begin = np.clip(begins + place + shift, begins, stops - width)
                    key = texts.hashes(begin, begin + width)
                    keys.append(mix(key ^ mix((n * (k + 1) + i).astype(np.uint64), 5)))
                    lines.append(mine)
    return np.concatenate(keys), np.concatenate(lines)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Texts, np.ndarray, np.ndarray, np.ndarray]]:
    for batch, texts in pieces(batches, "text"):
        starts, ends = texts.spans(texts.data == 0x0A)
        words = texts.words()[0]
        taken = np.searchsorted(words, starts) < np.searchsorted(words, ends)
        yield batch, texts, starts[taken], ends[taken], texts.hashes(starts[taken], ends[taken]).view(np.int64)


class _Seen:
    """Lines that a task has handed on already; forgotten when they become too many."""

    def __init__(self) -> None:
        self.lines: set[int] = set()

    def new(self, lines: np.ndarray) -> np.ndarray:
        """Places of the lines that come for the first time."""
        distinct, first = np.unique(lines, return_index=True)
        if len(self.lines) > SEEN_LINES:
            self.lines.clear()
        fresh = [place for line, place in zip(distinct.tolist(), first.tolist(), strict=True) if line not in self.lines]
        self.lines.update(distinct.tolist())
        return np.array(fresh, np.int64)


def _shared(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``entries`` (``bucket``, ``id``) of buckets with several ids, with each id's ``weight``: whom it meets.

    Most buckets have one line only. A window over the shuffled entries tells, so that keys are made and moved once.
    """
    bucket = Window.partitionBy("bucket")
    counted = entries.select("bucket", "id", F.count("*").over(bucket).alias("size"), F.min("id").over(bucket).alias("low"), F.max("id").over(bucket).alias("high"))
    met = scratch.write(counted.where("low <> high").select("bucket", "id", "size").distinct())
    return scratch.write(met.join(met.groupBy("id").agg(F.sum("size").alias("weight")), "id").select("bucket", "id", "weight"))


def repeated_lines(docs: DataFrame, text: str = "text", id_col: str = "doc_id", max_edits: int = 2) -> DataFrame:
    """One row per document: id, ``n_lines`` compared, ``n_dropped``, and ``dropped`` (``start``, ``first_id``).

    All lines but blank ones take part. Lines that are linked by steps of a few edits form a class: at most one edit
    for every ``BYTES_PER_EDIT`` bytes of the shorter line, and never more than ``max_edits``; shorter lines form one
    with their exact repeats only. Edits are of bytes, so that an accented letter may count twice. The first line of
    a class, by document id and place, stays, and every other one is listed in ``dropped``
    with the byte where it starts and the document that holds the first. Null and empty texts have no lines.
    Rows with a null id are not compared and drop nothing; rows that repeat an id count as one document's text.
    An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text].alias("text"))
    known = rows.where("id is not null")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, starts, _, lines in _lines(batches):
            owner = texts.owner(starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines), batch.column(0).take(pa.array(owner)), pa.array(starts - texts.offsets[owner])],
                ["line", "id", "start"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for _, texts, starts, ends, lines in _lines(batches):
            new = seen.new(lines)
            found, owner = segment_keys(texts, starts[new], ends[new], max_edits)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(lines[new][owner])], ["bucket", "id"])

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for _, texts, starts, ends, lines in _lines(batches):
            new = seen.new(lines)
            values = [texts.data[a:b].tobytes() for a, b in zip(starts[new], ends[new], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(lines[new]), pa.array(values, pa.binary())], ["id", "value"])

    def similar(a: bytes, b: bytes) -> bool:
        return within_edits(bytes(a).decode("latin-1"), bytes(b).decode("latin-1"), int(edit_budget(min(len(a), len(b)), max_edits)))

    found = scratch.write(known.mapInArrow(places, "line long, id long, start long"))
    entries = _shared(known.mapInArrow(keys, "bucket long, id long"), scratch)
    values = scratch.write(rows_of(known.mapInArrow(bodies, "id long, value binary"), entries).dropDuplicates(["id"]))
    classes = similar_components(
        entries, values, similar, lambda lines: same_letters(lines, max_edits), scratch).withColumnRenamed("id", "line")
    # A line's class is its component, or the line itself; the first place of a class is found by partial minima.
    classed = scratch.write(found.join(classes, "line", "left").select(F.coalesce("component", "line").alias("line"), "id", "start"))
    firsts = classed.groupBy("line").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    starts = classed.join(firsts, "line").where("id = first_id").groupBy("line", "first_id").agg(F.min("start").alias("first_start"))
    dropped = classed.join(starts, "line").where("id <> first_id or start <> first_start").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "first_id"))).alias("dropped"))
    counts = classed.groupBy("id").agg(F.count("*").alias("n_lines"))
    none = F.array().cast("array<struct<start:bigint,first_id:bigint>>")
    return scratch.finish(rows.select("id").join(counts, "id", "left").join(dropped, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.size(F.coalesce("dropped", none)).cast("long").alias("n_dropped"), F.coalesce("dropped", none).alias("dropped")))
