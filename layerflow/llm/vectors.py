"""Links embeddings whose cosine is at least 0.9, with a subspace pigeonhole join.

Unit vectors with cosine c are sqrt(2 - 2c) apart.  After a random rotation the dimensions
are split into blocks, and the squared distance is shared out among them in proportion to
their size: two close vectors stay within the share of at least one block.  So each block
gets a range join of its own: its vectors are sorted into slices by the block's first
coordinate, and only slices within reach of each other are compared.  Pairs within a block's
share are verified exactly, in double precision, and counted in the first block that finds
them.  Tasks return numbers of links, and links that keep groups connected, never all pairs.

Each distinct vector is compared once, however often it occurs.  Vectors that are NULL,
empty, zero or hold NULL or non-finite numbers link with nothing.  A shorter vector counts
as if zeros followed it.

The work grows with the square of the number of distinct vectors unless they are clustered:
in 64 evenly filled dimensions most slices are within reach of each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.links import spanning
from layerflow.operators.clusters import components
from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, ship_library

SLACK = 1e-9


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Subspaces:
    """A rotation, and the blocks of dimensions with their shares of the squared distance."""

    def __init__(self, dims: int, blocks: int, cosine: float):
        self.dims, self.cosine = dims, cosine
        self.turn = np.linalg.qr(np.random.default_rng(5).standard_normal((dims, dims)))[0]
        self.parts = [p for p in np.array_split(np.arange(dims), blocks) if len(p)]
        self.budgets = np.array([(2 - 2 * cosine) * len(p) / dims + SLACK for p in self.parts])

    def units(self, vectors) -> np.ndarray:
        found = np.zeros((len(vectors), self.dims))
        for row, v in zip(found, vectors):
            row[: len(v)] = v
        found /= np.abs(found).max(axis=1, keepdims=True, initial=1e-300)
        return found / np.linalg.norm(found, axis=1, keepdims=True)

    def links(self, block: int, x: np.ndarray, y: np.ndarray, same: bool):
        """Positions of linked pairs that this block is the first to find."""
        rx, ry = x @ self.turn, y @ self.turn
        part = self.parts[block]
        bx, by = rx[:, part], ry[:, part]
        square = (by**2).sum(axis=1)
        for k in range(0, len(x), 512):
            some = bx[k : k + 512]
            apart = (some**2).sum(axis=1)[:, None] + square - 2 * some @ by.T
            i, j = np.nonzero(apart <= self.budgets[block] + SLACK)
            i += k
            if same:
                i, j = i[i < j], j[i < j]
            for c in range(0, len(i), 1 << 16):
                a, b = i[c : c + (1 << 16)], j[c : c + (1 << 16)]
                near = np.einsum("ij,ij->i", x[a], y[b]) >= self.cosine
                a, b = a[near], b[near]
                squares = (rx[a] - ry[b]) ** 2
                within = np.stack([squares[:, p].sum(axis=1) for p in self.parts], axis=1) <= self.budgets
                first = within.argmax(axis=1) == block
                yield a[first], b[first]


def vector_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
    blocks: int = 4, slice_rows: int = 8192,
) -> DataFrame:
    """For each vector its id, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    that can be reached) and ``kept`` (whether it is that id)."""
    spark = vectors.sparkSession
    ship_library(spark)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    distinct = SavedTable(
        rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).groupBy("vector").agg(
            F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")
        ), "vectors",
    ).df
    n, dims = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    space = Subspaces(dims or 1, min(blocks, dims or 1), cosine)
    slices = max(1, math.ceil(n / slice_rows))

    def leading(batches):
        for batch in batches:
            turned = space.units(batch["vector"]) @ space.turn
            yield pd.DataFrame({f"c{b}": turned[:, p[0]] for b, p in enumerate(space.parts)})

    names = [f"c{b}" for b in range(len(space.parts))]
    inner = [i / slices for i in range(1, slices)]
    cuts = np.zeros((len(names), 0))
    if inner:
        leads = distinct.select("vector").mapInPandas(leading, ", ".join(f"{c} double" for c in names))
        cuts = np.array(leads.agg(*[F.percentile_approx(c, inner, 10 * slices) for c in names]).first())

    def deal(batches):
        for batch in batches:
            turned = space.units(batch["vector"]) @ space.turn
            for b, part in enumerate(space.parts):
                own = np.searchsorted(cuts[b], turned[:, part[0]], side="right")
                low, high = np.r_[-np.inf, cuts[b]], np.r_[cuts[b], np.inf]
                for other in range(slices):
                    left, right = np.minimum(own, other), np.maximum(own, other)
                    reach = low[right] - high[left] <= math.sqrt(space.budgets[b]) + SLACK
                    yield batch[reach].assign(block=b, left=left[reach], right=right[reach], own=own[reach])

    def compare(key, batch: pd.DataFrame) -> pd.DataFrame:
        block, left, right = key
        sides = [batch[batch["own"] == k] for k in (left, right)]
        x, y = (space.units(s["vector"]) for s in sides)
        ids, copies = ([s[c].to_numpy() for s in sides] for c in ("first", "copies"))
        counts, a, b = [np.zeros(len(s), np.int64) for s in sides], [], []
        for i, j in space.links(block, x, y, left == right):
            np.add.at(counts[0], i, copies[1][j])
            np.add.at(counts[1], j, copies[0][i])
            u, v = spanning(ids[0][i], ids[1][j])
            a.append(u)
            b.append(v)
        u, v = spanning(*(np.concatenate(z or [np.zeros(0, np.int64)]) for z in (a, b)))
        out = [pd.DataFrame({"a": i[c > 0], "b": i[c > 0], "n": c[c > 0]}) for i, c in zip(ids, counts)]
        return pd.concat([*out, pd.DataFrame({"a": u, "b": v, "n": 0})])

    tiles = "vector " + distinct.schema["vector"].dataType.simpleString() + ", first bigint, copies bigint, block int, left int, right int, own int"
    found = SavedTable(
        distinct.select("vector", "first", "copies").mapInPandas(deal, tiles)
        .groupBy("block", "left", "right").applyInPandas(compare, "a bigint, b bigint, n bigint"), "vector-links",
    ).df
    counts = found.where("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = components(found.where("a <> b"))
    known = SavedTable(
        distinct.join(counts, "first", "left").join(groups, F.col("first") == groups["node"], "left").select(
            F.col("vector").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        ), "vector-groups",
    ).df
    return rows.join(known, rows["vector"] == known["same"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and group of every embedding, whatever its label."""
    return vector_groups(read_table(spark, tables_dir, "embeddings"))
