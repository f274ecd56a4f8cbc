"""Near-duplicate documents by one-permutation MinHash.

Each text is reduced to its distinct word shingles, hashed once. The hash range is cut into bins, each bin
keeps its smallest hash, and an empty bin borrows from the bin that a universal hash of its own number
points to (optimal densification). Bands of bins name buckets, and documents that share a bucket are
compared (see ``buckets``). Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.buckets import rows_of, shared_entries, similar_components
from shopgraph.llm.textbytes import Texts, mix, pieces, windows
from shopgraph.session import Scratch

BANDS, ROWS = 26, 5  # a pair at similarity 0.8 shares no bucket once in 30,000 times, at 0.85 once in 4 million
_OWNER_SHIFT, _HASH_BITS = np.uint64(52), np.uint64(12)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ordered by text and hash, and their text.

    A text with fewer words than ``size`` has one shingle, the whole sequence; one without words has none.
    """
    starts, ends = texts.words()
    owner = texts.owner(starts)
    words = texts.hashes(starts, ends, lower=True)
    keys, first = windows(words, owner, size)
    parts, owners = [keys], [owner[first]]
    n_words = np.bincount(owner, minlength=texts.n)
    for n in range(1, size):
        short, at = windows(words, owner, n)
        whole = n_words[owner[at]] == n
        parts.append(short[whole])
        owners.append(owner[at][whole])
    keys, owner = np.concatenate(parts), np.concatenate(owners).astype(np.uint64)
    keys = np.sort((owner << _OWNER_SHIFT) | (keys >> _HASH_BITS))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys & np.uint64((1 << 52) - 1), (keys >> _OWNER_SHIFT).astype(np.int64)


def signatures(shingles: np.ndarray, owner: np.ndarray, n: int, bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each of ``n`` texts; rows of texts without shingles mean nothing."""
    slot = (shingles * np.uint64(bins)) >> np.uint64(52)
    place = owner * bins + slot.astype(np.int64)
    lowest = np.concatenate([[True], place[1:] != place[:-1]]) if len(place) else np.empty(0, bool)
    out = np.zeros(n * bins, np.uint64)
    out[place[lowest]] = shingles[lowest]
    full = np.zeros(n * bins, bool)
    full[place[lowest]] = True
    out, full = out.reshape(n, bins), full.reshape(n, bins)
    rows, empty = np.nonzero(~full & full.any(axis=1, keepdims=True))
    attempt = 0
    while len(rows):
        attempt += 1
        donor = (mix(empty.astype(np.uint64), attempt) % np.uint64(bins)).astype(np.int64)
        found = full[rows, donor]
        out[rows[found], empty[found]] = out[rows[found], donor[found]]
        rows, empty = rows[~found], empty[~found]
    return out


def _sketch(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in pieces(batches, "text"):
        shingles, owner = shingle_sets(texts, size)
        count = np.bincount(owner, minlength=texts.n)
        ends = np.concatenate([[0], np.cumsum(count)])

        def digest(seed: int) -> np.ndarray:
            total = np.zeros(len(shingles) + 1, np.uint64)
            np.cumsum(mix(shingles, seed), out=total[1:])
            return (total[ends[1:]] - total[ends[:-1]]).view(np.int64)

        minima = signatures(shingles, owner, texts.n, bands * rows).reshape(texts.n, bands, rows)
        bucket = np.zeros((texts.n, bands), np.uint64) + np.arange(bands, dtype=np.uint64)
        for k in range(rows):
            bucket = mix(bucket ^ minima[:, :, k], k + 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(count), pa.array(digest(11)), pa.array(digest(12)),
             pa.ListArray.from_arrays(np.arange(texts.n + 1, dtype=np.int32) * bands, bucket.reshape(-1).view(np.int64))],
            ["id", "n_shingles", "digest1", "digest2", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in pieces(batches, "text"):
        shingles, owner = shingle_sets(texts, size)
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts.n))]) * 8
        data = pa.Array.from_buffers(pa.binary(), texts.n, [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(shingles))])
        yield pa.RecordBatch.from_arrays([batch.column(0), data], ["id", "value"])


def _similar(left: bytes, right: bytes, percent: int) -> bool:
    """Whether two ascending sets of shingle hashes have at least this Jaccard similarity."""
    left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    both = np.sort(np.concatenate([left, right]), kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _similar_sets(sets: list[bytes], percent: int) -> Callable[[int], np.ndarray]:
    """For one of some sets, which of them have at least this Jaccard similarity to it."""
    sizes = np.array([len(x) // 8 for x in sets])
    starts = np.cumsum(sizes) - sizes
    shingle = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)[1]
    chosen = np.zeros(len(shingle), bool)

    def similar_to(i: int) -> np.ndarray:
        own = shingle[starts[i]:starts[i] + sizes[i]]
        chosen[own] = True
        common = np.add.reduceat(chosen[shingle], starts, dtype=np.int64)
        chosen[own] = False
        return 100 * common >= percent * (sizes + sizes[i] - common)

    return similar_to


def near_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shingle_words: int = 5,
                    similarity_percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of distinct word shingles (A-Z as a-z) have a Jaccard
    similarity of at least ``similarity_percent`` / 100; a component is everything reachable over links,
    named by its smallest id, and ``kept`` marks that document. Null and empty texts have no shingles and
    are linked with nothing. Ids are whole numbers; rows with a null id come back with a null component
    and are kept, since nothing can refer to them. Rows that repeat an id are one document if their texts
    agree. An empty table gives an empty result; other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text].alias("text"))
    sketches = scratch.write(texts.mapInArrow(
        lambda batches: _sketch(batches, shingle_words, bands, rows),
        "id long, n_shingles long, digest1 long, digest2 long, buckets array<long>"))

    # Equal sets are one class from here on; only its smallest id takes part in the search.
    same = ["n_shingles", "digest1", "digest2"]
    solid = sketches.where("n_shingles > 0 and id is not null")
    classes = scratch.write(solid.groupBy(*same).agg(F.min("id").alias("first"), F.min_by("buckets", "id").alias("buckets")))
    entries = shared_entries(classes.select(F.col("first").alias("id"), F.explode("buckets").alias("bucket")), scratch)
    sets = scratch.write(rows_of(texts, entries).mapInArrow(
        lambda batches: _sets(batches, shingle_words), "id long, value binary").dropDuplicates(["id"]))
    labels = similar_components(entries, sets, lambda a, b: _similar(a, b, similarity_percent),
                                lambda values: _similar_sets(values, similarity_percent), scratch)
    grouped = classes.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    joined = sketches.drop("buckets").join(grouped, same, "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
    return scratch.finish(joined.select(F.col("id").alias(id_col), "n_shingles",
                         F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
