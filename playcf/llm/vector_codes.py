"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

A vector is cut into equal parts, and each part position has a codebook of its
own, fitted over all vectors.  Which entries can be nearest to a part is worked
out once for each cell of a coarse grid and remembered: an entry is left out if
even the nearest corner of the cell is farther from it than the farthest corner
is from another entry.  Only the entries that remain are compared exactly, so
codes are the same as without the grid.

All arithmetic is in whole numbers.  Results don't depend on how the vectors are
spread over tasks, and a task that is run again gives the same sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcf.llm.text import mix
from playcf.session import stage_table, table_path

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Whole numbers a unit of a component is divided into.
SCALE = 4096
#: Width of a grid cell, in whole numbers, as a power of two.
CELL_BITS = 9
#: Cells a task remembers for each part; beyond that it starts anew.
MOST_CELLS = 1 << 17
#: Components beyond this would overflow the sums of squares.
MOST_COMPONENT = 1 << 26


def whole_parts(column: pa.Array, parts: int = PARTS) -> np.ndarray:
    """The vectors as whole numbers, rounded down, by vector, part and component."""
    if not len(column):
        return np.zeros((0, parts, 0), np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) % (len(column) * parts) or len(set(column.value_lengths().to_pylist())) > 1:
        raise ValueError(f"vectors need one common length that is a multiple of {parts}")
    if len(values) and np.abs(values).max() > MOST_COMPONENT:
        raise ValueError(f"vectors have components beyond {MOST_COMPONENT // SCALE}; scale them first")
    return values.astype(np.int64).reshape(len(column), parts, -1)


class GridMemo:
    """Finds the nearest entry of one codebook, remembering by grid cell which entries to compare."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[int, int] = {}
        self.known = np.zeros((0, entries.shape[1]), np.int64)
        self.open = np.zeros((0, len(entries)), bool)

    def _bounds(self, cells: np.ndarray) -> np.ndarray:
        """By cell, the entries that no other one beats everywhere in it."""
        low, high = cells[:, None] << CELL_BITS, ((cells[:, None] + 1) << CELL_BITS) - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
        return (nearest**2).sum(2) <= (farthest**2).sum(2).min(1)[:, None]

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """By point, the entries that can be nearest to it."""
        cells = points >> CELL_BITS
        hashes = np.zeros(len(points), np.uint64)
        for component in cells.T:
            hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + component.astype(np.uint64))
        found, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.cells) > MOST_CELLS:
            self.__init__(self.entries)
        new = np.array([h not in self.cells for h in found.tolist()], bool)
        if new.any():
            self.cells.update(zip(found[new].tolist(), range(len(self.known), len(self.known) + int(new.sum())), strict=True))
            self.known = np.concatenate([self.known, cells[first[new]]])
            self.open = np.concatenate([self.open, self._bounds(cells[first[new]])])
        at = np.array([self.cells[h] for h in found.tolist()], np.int64)[of]
        # Another cell with the same hash says nothing about this one: compare all entries.
        return self.open[at] | (self.known[at] != cells).any(axis=1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each point's nearest entry, the lower one of equals, and its squared distance."""
        if points.shape[1] != self.entries.shape[1]:
            raise ValueError("vectors need one common length")
        code, best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for k, rows in enumerate(self.candidates(points).T):
            rows = np.flatnonzero(rows)
            distance = ((points[rows] - self.entries[k]) ** 2).sum(axis=1)
            closer = distance < best[rows]
            code[rows[closer]], best[rows[closer]] = k, distance[closer]
        return code, best


def finite_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds no null, infinite or undefined component."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [GridMemo(book) for book in codebooks]
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            points = whole_parts(batch.column(0), parts)
            for p, memo in enumerate(memos if len(points) else ()):
                code, _ = memo.nearest(points[:, p])
                counts[p] += np.bincount(code, minlength=entries)
                np.add.at(sums[p], code, points[:, p])
        slot = np.repeat(np.arange(parts * entries), width)
        place = np.tile(np.arange(width), parts * entries)
        columns = (slot, place, np.repeat(counts.ravel(), width), sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["slot", "place", "n", "total"])

    added = vectors.select("embedding").mapInArrow(add_up, "slot long, place long, n long, total long")
    moved = codebooks.reshape(parts * entries, width).copy()
    for row in added.groupBy("slot", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
        moved[row.slot, row.place] = row.total // row.n
    return moved.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """One codebook for each part, by part, entry and component, fitted over all vectors.

    Entries start at the vectors with the smallest ``vec_id``; fewer vectors make
    fewer entries.  ``vectors`` hold finite components only (see :func:`finite_vectors`).
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    codebooks = np.ascontiguousarray(whole_parts(first["embedding"].combine_chunks(), parts).transpose(1, 0, 2))
    for _ in range(rounds if first.num_rows else 0):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Each vector's ``code``, one byte per part, and ``error``, its squared distance from what the code stands for.

    All other columns stay, but for the vector itself and columns of these two names.
    """
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    kept = vectors.select("embedding", *others)
    schema = kept.drop("embedding").schema.add("code", "binary").add("error", "long")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [GridMemo(book) for book in codebooks]
        for batch in batches:
            points = whole_parts(batch.column(0), len(codebooks))
            codes, errors = np.zeros(points.shape[:2], np.uint8), np.zeros(len(points), np.int64)
            for p, memo in enumerate(memos if len(points) else ()):
                code, distance = memo.nearest(points[:, p])
                codes[:, p] = code
                errors += distance
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], code, pa.array(errors)], [*others, "code", "error"])

    return kept.mapInArrow(assign, schema)


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding, with its error and the error of all embeddings of its label.

    Embeddings that are null or hold a null or non-finite component are left out.
    Labels may be null; those rows count as one label.
    """
    vectors = finite_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stage_table(encode(vectors.select("vec_id", "label", "embedding"), codebooks), "codes")
    errors = stage_table(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
