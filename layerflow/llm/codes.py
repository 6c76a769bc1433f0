"""Compresses vectors to short codes by product quantisation in whole numbers.

A vector is cut into equal consecutive parts, and each part position has a codebook.  A part is
stored as the number of its nearest codebook entry.  The entries are fitted by k-means: every round
assigns all parts, and Spark adds up the parts of each entry, one partial sum per task.

Most entries are ruled out before any distance is taken.  A part lies in a cell of a coarse grid,
and an entry whose smallest distance to that cell exceeds another entry's largest distance to it
can't be nearest anywhere in the cell.  Each task remembers which entries a cell has left; only
those are measured exactly.

Components are scaled and rounded down to whole numbers, so results don't depend on the order of
additions.  Dropped are vectors that are NULL or hold NULL or non-finite components.  A shorter
vector counts as if zeros followed it.  Components beyond ``LIMIT`` count as that, which keeps all
distances exact.  Repeated rows are coded one by one; rows with a NULL id are coded and begin a
codebook only after all others.  An empty table gives empty codebooks and no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, ship_library

SCALE, LIMIT = 4096, 1 << 15
CELL = 512  # width of a grid cell
GRID_SHIFT = CELL.bit_length() - 1


def whole_numbers(vector: Column, dims: int) -> Column:
    """A vector's components, scaled and rounded down, with zeros up to ``dims``."""
    scaled = F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double"), F.lit(LIMIT - 1.0)), F.lit(-float(LIMIT))) * SCALE).cast("int")
    )
    return F.concat(scaled, F.array_repeat(F.lit(0), F.lit(dims) - F.size(vector)))


def finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


class GridCodebook:
    """The codebook of one part position, with the entries that each grid cell leaves."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.left: dict[bytes, np.ndarray] = {}

    def _entries_left(self, cells: np.ndarray) -> np.ndarray:
        """For each cell and entry, whether the entry can be nearest to a point of the cell."""
        low = cells[:, None, :].astype(np.int64) << GRID_SHIFT
        below, above = low - self.entries, self.entries - (low + CELL - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part the nearest entry, the first of equally near ones, and its squared distance."""
        packed = np.ascontiguousarray(parts >> GRID_SHIFT, dtype=np.int32)
        names = packed.view(np.dtype((np.void, packed.itemsize * packed.shape[1]))).ravel()
        found, first, cell = np.unique(names, return_index=True, return_inverse=True)
        keys = [k.tobytes() for k in found]
        new = [i for i, k in enumerate(keys) if k not in self.left]
        for start in range(0, len(new), 4096):
            some = new[start : start + 4096]
            self.left.update(zip((keys[i] for i in some), self._entries_left(packed[first[some]])))
        left = np.array([self.left[k] for k in keys])[cell]
        best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
        for number, entry in enumerate(self.entries):
            rows = np.flatnonzero(left[:, number])
            apart = ((parts[rows] - entry) ** 2).sum(axis=1)
            nearer = apart < best[rows]
            best[rows[nearer]], code[rows[nearer]] = apart[nearer], number
        return code, best


def _parts_of(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """(row, part position, place in the part) of a batch of whole-number vectors."""
    numbers = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return numbers.reshape(batch.num_rows, parts, -1)


def _new_entries(numbers: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: the mean of each entry's parts, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [GridCodebook(book) for book in books]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                for p, grid in enumerate(grids):
                    own = _parts_of(batch, parts)[:, p]
                    code, _ = grid.nearest(own)
                    np.add.at(sums[p], code, own)
                    counts[p] += np.bincount(code, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry], pa.int64()),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    partial = numbers.select("numbers").mapInArrow(add_up, "part int, entry int, n bigint, sums array<bigint>")
    totals = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    new = books.copy()
    for row in totals.collect():  # one row for each entry in use
        new[row.part, row.entry] = [total // row.n for total in row["sums"]]
    return new


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6,
    keep: list[str] | None = None,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as an array (part, entry, place in the part).

    The codes have ``id_col``, the columns ``keep``, ``code`` (one entry number for each part, as bytes) and ``error``,
    the squared distance, in scaled units, between the vector and what its code stands for.  The codebooks begin with the
    parts of the first ``entries`` vectors by id."""
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    ship_library(vectors.sparkSession)
    named = [F.col(id_col).alias("id"), F.struct(*[F.col(c) for c in keep or []], F.lit(0).alias("_")).alias("kept")]
    usable = vectors.where(finite(F.col(vector_col))).select(*named, F.col(vector_col).alias("vector"))
    dims = max(1, usable.agg(F.max(F.size("vector"))).first()[0] or 0)
    width = -(-dims // parts)
    numbers = SavedTable(usable.select("id", "kept", whole_numbers(F.col("vector"), parts * width).alias("numbers")), "whole-vectors").df
    first = numbers.select("id", "numbers").orderBy(F.asc_nulls_last("id"), "numbers").limit(entries).collect()
    books = np.array([row.numbers for row in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        books = _new_entries(numbers, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [GridCodebook(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                own = _parts_of(batch, parts)
                codes, errors = zip(*(grid.nearest(own[:, p]) for p, grid in enumerate(grids)))
                code = [row.tobytes() for row in np.stack(codes, axis=1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("kept"), pa.array(code, pa.binary()), pa.array(np.sum(errors, axis=0), pa.int64())],
                    names=["id", "kept", "code", "error"],
                )

    types = {f.name: f.dataType.simpleString() for f in numbers.schema.fields}
    coded = numbers.mapInArrow(encode, f"id {types['id']}, kept {types['kept']}, code binary, error bigint")
    return SavedTable(coded, "vector-codes").df.select(
        F.col("id").alias(id_col), *[F.col("kept")[c].alias(c) for c in keep or []], "code", "error"
    ), books


def restore_vectors(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors that codes (row, part) stand for, in the original scale."""
    return np.concatenate([book[codes[:, p]] for p, book in enumerate(books)], axis=1) / SCALE


def code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every usable embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = SavedTable(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").df
    return codes.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
