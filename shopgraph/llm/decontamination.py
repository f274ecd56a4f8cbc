"""Benchmark items inside training documents, small changes included.

An item of n words may appear with up to k word edits. Cut into k + 1 pieces, at least one piece must then
stand unchanged in the document. Piece hits are found by hash at every word of every document and
confirmed with Myers' bit-parallel edit distance between the item and the words around the hit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.textbytes import Texts, pieces, windows
from shopgraph.session import Scratch

# Words of a piece that are looked up at most; pieces of short items have fewer.
ANCHOR_WORDS = 5
# Characters of benchmark text that are searched for at once; a larger benchmark takes several passes.
BLOCK_CHARS = 8 << 20

# Words are runs of letters and digits in any script: punctuation and case do not count.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = texts.spans(_SEPARATORS[texts.data])
    return texts.hashes(starts, ends, lower=True), texts.owner(starts)


def edit_match(pattern: dict[int, int], n: int, words: list[int]) -> tuple[int, int]:
    """The least edit distance between a pattern of ``n`` words and any run of ``words``, and where that run ends.

    ``pattern`` maps a word to the bits of its places. One step per word updates a whole column of the
    distance table, kept as two bit vectors of rises and falls.
    """
    full, top = (1 << n) - 1, 1 << (n - 1)
    rise, fall, score, best, at = full, 0, n, n, 0
    for k, word in enumerate(words):
        same = pattern.get(word, 0)
        diagonal = (((same & rise) + rise) ^ rise) | same | fall
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        if score < best:
            best, at = score, k + 1
    return best, at


@dataclass
class Items:
    """Benchmark items prepared for the search."""

    ids: list[int]
    lengths: list[int]
    budgets: list[int]
    patterns: list[dict[int, int]]
    anchors: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by words: sorted hashes, items, offsets

    @classmethod
    def prepare(cls, ids: list[int], texts: list[str], error_share: float) -> Items:
        hashes, owner = _words(Texts(pa.array(texts, pa.string())))
        out, found = cls([], [], [], [], {}), {}
        for k, item in enumerate(ids):
            words = hashes[slice(*np.searchsorted(owner, [k, k + 1]))]
            n = len(words)
            if not n:
                continue
            budget = min(math.floor(error_share * n), n - 1)
            places: dict[int, int] = {}
            for i, word in enumerate(words.tolist()):
                places[word] = places.get(word, 0) | 1 << i
            for piece in range(budget + 1):
                offset, end = piece * n // (budget + 1), (piece + 1) * n // (budget + 1)
                size = min(end - offset, ANCHOR_WORDS)
                key = windows(words[offset:offset + size], np.zeros(size, np.int64), size)[0][0]
                found.setdefault(size, []).append((int(key), len(out.ids), offset))
            for column, value in zip((out.ids, out.lengths, out.budgets, out.patterns), (item, n, budget, places), strict=True):
                column.append(value)
        for size, rows in found.items():
            keys, which, offsets = zip(*sorted(rows), strict=True)
            out.anchors[size] = np.array(keys, np.uint64), np.array(which), np.array(offsets)
        return out

    def search(self, texts: Texts) -> dict[tuple[int, int], tuple[int, int]]:
        """Per (text, item) found: the least number of edits, and the word after the best match."""
        words, owner = _words(texts)
        first_word = np.searchsorted(owner, np.arange(texts.n + 1))
        tries: set[tuple[int, int, int]] = set()
        for size, (keys, which, offsets) in self.anchors.items():
            hashes, at = windows(words, owner, size)
            low, high = (np.searchsorted(keys, hashes, side=side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low):
                tries.update((int(owner[at[k]]), int(which[j]), int(at[k] - offsets[j])) for j in range(low[k], high[k]))
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, start in sorted(tries):
            if found.get((text, item), (1, 0))[0] == 0:
                continue
            begin = max(first_word[text], start - self.budgets[item])
            end = min(first_word[text + 1], start + self.lengths[item] + self.budgets[item])
            edits, after = edit_match(self.patterns[item], self.lengths[item], words[begin:end].tolist())
            if edits <= self.budgets[item] and edits < found.get((text, item), (edits + 1, 0))[0]:
                found[text, item] = edits, int(begin - first_word[text]) + after
        return found


def _blocks(benchmark: DataFrame, text: str, id_col: str, error_share: float) -> Iterator[Items]:
    """The benchmark in parts of bounded size."""
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + chars // BLOCK_CHARS
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).orderBy("id", "text").collect()
        yield Items.prepare([r.id for r in block], [r.text for r in block], error_share)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id",
               item_text: str = "text", item_id: str = "item_id", error_share: float = 0.15) -> DataFrame:
    """One row per document and benchmark item that it contains: ids, ``edits`` and ``end_word``.

    An item is found when some run of the document's words is within ``error_share`` of the item's length
    in word edits, rounded down, so items of few words must appear unchanged. ``end_word`` counts the document's words up to the end of the best match. Null and empty texts and items match
    nothing. Repeated rows are searched one by one; an empty table on either side gives no rows.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "leaks")
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text].alias("text"))
    schema = f"{id_col} long, {item_id} long, edits long, end_word long"
    out = spark.createDataFrame([], schema)
    for items in _blocks(benchmark, item_text, item_id, error_share):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, texts in pieces(batches, "text"):
                found = sorted(shared.value.search(texts).items())
                columns = [batch.column(0).take(pa.array([t for (t, _), _ in found], pa.int64())),
                           [shared.value.ids[i] for (_, i), _ in found], [e for _, (e, _) in found], [a for _, (_, a) in found]]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) if isinstance(x, list) else x for x in columns],
                                                 [id_col, item_id, "edits", "end_word"])

        out = out.union(scratch.write(rows.mapInArrow(run, schema)))
        shared.unpersist()
    return scratch.finish(out)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
               item_id: str = "item_id", error_share: float = 0.15) -> DataFrame:
    """The documents that contain no benchmark item, all columns unchanged; see ``find_leaks``."""
    for items in _blocks(benchmark, item_text, item_id, error_share):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, texts in pieces(batches, text):
                clean = np.ones(texts.n, bool)
                clean[[k for k, _ in shared.value.search(texts)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
