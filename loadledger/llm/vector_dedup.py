"""Near-duplicate vectors by cosine, with products of int8 tiles.

Every vector is scaled to length 1 and rounded to 8-bit codes.  The product of
two tiles of codes estimates all their cosines at once, and each vector's
rounding error bounds how far an estimate can be off.  Only pairs that may
reach the threshold are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType

from loadledger.llm.common import components, written

TILE_ROWS = 4096
#: Rows of a tile whose estimates are held at once.
STRIP = 512


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, the scale of each row's codes, and the length of each row's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def tile_links(x: np.ndarray, y: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``x`` and ``y`` whose cosine reaches the threshold; each pair once if both are the ``same`` tile.

    With a = a' + e and b = b' + f, where a' and b' are the rounded vectors
    and a and b have length 1, a.b differs from a'.b' by at most |e| + |f| +
    |e||f|.  (a.b - a'.b' = e.b + a.f - e.f.)
    """
    norms = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    (cx, sx, ex), (cy, sy, ey) = quantise(x / norms[0][:, None]), quantise(y / norms[1][:, None])
    # Sums of products of codes are whole numbers, exact in single precision up to 2**24.
    exact = np.float32 if x.shape[1] * 127 * 127 < 1 << 24 else np.float64
    cy = cy.astype(exact).T
    slack = 1e-6 + ey.max() * (1 + ex.max())
    for start in range(0, len(x), STRIP):
        stop = min(start + STRIP, len(x))
        first = start if same else 0
        # estimate * sx * sy >= threshold - error, with the tile's largest error and, below, each pair's own
        estimate = cx[start:stop].astype(exact) @ cy[:, first:]
        estimate *= sy[first:].astype(exact)
        row, column = np.nonzero(estimate >= ((threshold - ex[start:stop] - slack) / sx[start:stop]).astype(exact)[:, None])
        value = estimate[row, column] * sx[start + row]
        row, column = row + start, column + first
        near = value >= threshold - ex[row] - ey[column] - ex[row] * ey[column] - 1e-6
        if same:
            near &= column > row
        row, column = row[near], column[near]
        for part in range(0, len(row), 1 << 16):
            i, j = row[part : part + (1 << 16)], column[part : part + (1 << 16)]
            keep = np.einsum("ij,ij->i", x[i], y[j]) / (norms[0][i] * norms[1][j]) >= threshold
            yield i[keep], j[keep]


class Forest:
    """Joins linked rows; keeps one edge for each join instead of every pair."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(self.root, a, b)
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def _tile(threshold: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        same = key[0] == key[1]
        rows = rows.sort_values(["tile", "key"])
        vectors = np.stack([np.frombuffer(v, np.float64) for v in rows["data"]])
        copies, keys, ids = (rows[c].to_numpy() for c in ("copies", "key", "first"))
        cut = len(rows) if same else int((rows["tile"] == key[0]).sum())
        links, forest = np.zeros(len(rows), np.int64), Forest(len(rows))
        shift = 0 if same else cut
        if same or 0 < cut < len(rows):
            for i, j in tile_links(vectors[:cut], vectors[shift:], threshold, same):
                np.add.at(links, i, copies[j + shift])
                np.add.at(links, j + shift, copies[i])
                forest.join(i, j + shift)
        keep = links > 0
        return pd.DataFrame({"key": keys[keep], "links": links[keep], "a": ids[keep], "b": ids[forest.root[keep]]})

    return run


@F.pandas_udf(BinaryType())
def _doubles(vectors: pd.Series) -> pd.Series:
    """The vector as bytes; null if it is null, zero, or holds null or non-finite components."""
    def one(vector) -> bytes | None:
        if vector is None or not len(vector):
            return None
        values = np.array(vector, np.float64)
        size = np.abs(values).max()
        # A vector times a power of two has the same cosines, and its squares stay in range.
        return (values * 2.0 ** -np.frexp(size)[1]).tobytes() if np.isfinite(size) and size > 0 else None

    return vectors.map(one)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links and components of vectors whose cosine reaches the threshold: id, n_links, component_id, kept.

    One row per input row.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the rows with that id.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing.  Rows with equal ids are one
    vertex with the links of each row; a null id is a component of its own.
    All vectors have one length; other columns are ignored.

    Equal vectors are compared once, weighted by their number, so a common
    vector costs no more than a rare one.  A tile returns link counts and a
    spanning forest, never all pairs.
    """
    rows = written(vectors.select(F.col(id_col).cast("long").alias("id"), _doubles(vector_col).alias("data")), "vectors")
    valid = rows.where("data is not null and id is not null").withColumn("digest", F.sha2("data", 256))
    distinct = valid.groupBy("digest").agg(F.min("data").alias("data"), F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = written(distinct.withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    n = max(1, -(-distinct.count() // TILE_ROWS))
    tiles = distinct.select(F.pmod(F.xxhash64("digest"), F.lit(n)).cast("int").alias("tile"), "key", "first", "copies", "data",
                            F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("other"))
    found = written(tiles.groupBy(F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y")).applyInPandas(
        _tile(threshold), "key long, links long, a long, b long"), "vector-links")

    members = written(valid.select("id", "digest").join(distinct.select("digest", "key", "first", "copies"), "digest").drop(
        "digest"), "vector-members")
    groups = written(components(found.select("a", "b").union(members.select("id", "first"))), "vector-groups")
    links = written(found.groupBy("key").agg(F.sum("links").alias("links")), "vector-counts")
    counted = members.join(links, "key", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = rows.where("data is null or id is null").select("id", F.lit(0).cast("long").alias("n_links"))
    component = F.coalesce("component", "id")
    return counted.union(alone).join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "n_links", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
