"""Near-duplicate vectors by lattice hashing.

Each table projects unit vectors to eight random directions and finds the nearest point of
the E8 lattice, whose cells pack space more evenly than cubes. A vector is stored under its
own cell and looks into the nearest other cells too; whatever meets there is compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.llm.components import connected_components, spanning
from foldline.llm.tables import written
from foldline.llm.text import PRIME, mixed


def nearest_in_d8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and a next nearest point of D8 (integers with an even sum) to each row of ``x``."""
    near = np.rint(x)
    gap = x - near
    order = np.argsort(-np.abs(gap), axis=1)
    rows = np.arange(len(x))
    step = np.where(gap >= 0, 1.0, -1.0)
    odd = near.sum(1) % 2 != 0
    first, second = near.copy(), near.copy()
    # Rounding the least certain coordinates the other way, one or two of them, changes or keeps the parity.
    first[rows[odd], order[odd, 0]] += step[odd, order[odd, 0]]
    second[rows, order[:, 1]] += step[rows, order[:, 1]]
    second[rows[~odd], order[~odd, 0]] += step[~odd, order[~odd, 0]]
    return first, second


def e8_cells(x: np.ndarray) -> np.ndarray:
    """Four E8 points near each row of ``x``, nearest first, in half units: shape (rows, 4, 8)."""
    points = np.stack([*nearest_in_d8(x), *(p + 0.5 for p in nearest_in_d8(x - 0.5))], axis=1)
    order = np.argsort(((points - x[:, None, :]) ** 2).sum(2), axis=1, kind="stable")
    return np.rint(2 * np.take_along_axis(points, order[:, :, None], axis=1)).astype(np.int64)


def cell_keys(unit: np.ndarray, table: int, scale: float) -> np.ndarray:
    """Keys of the cells of one table that each unit vector falls in or near, its own first."""
    directions = np.random.default_rng(table).standard_normal((unit.shape[1], 8))
    cells = e8_cells(unit @ directions / scale)
    key = np.full(cells.shape[:2], table + 1, np.uint64)
    for k in range(8):
        key = mixed(key * PRIME + cells[:, :, k].astype(np.uint64))
    return key.view(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix; shorter ones are filled up with 0."""
    rows = column.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for row, values in zip(out, rows):
        row[:len(values)] = values
    return out


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float, tables: int = 8, scale: float = 1.6,
                           most_rows: int = 3000) -> DataFrame:
    """Each row's (vec_id, n_links, component_id, kept) from (vec_id, embedding, label).

    Rows are linked if they have one label and their cosine is at least ``least_cosine``.
    Vectors of other lengths are filled up with 0. Null and zero vectors, those with null or
    non-finite components and those without a label link with nothing. ``kept`` marks the
    smallest vec_id of a component; rows without a vec_id are null there and kept.
    """
    rows = written(vectors.select("vec_id", "embedding", "label"), "vectors")
    takes_part = F.coalesce(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
                            & F.col("vec_id").isNotNull(), F.lit(False))
    fit = rows.where(takes_part)
    classes = written(fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")

    def hashed(batches):
        for batch in batches:
            v = as_matrix(batch.column("embedding"))
            unit = v / np.abs(v).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            cells = np.stack([cell_keys(unit, t, scale) for t in range(tables)], 1) if len(v) else np.empty((0, tables, 4), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), batch.column("label"),
                 pa.array([u.tobytes() for u in unit], pa.binary()), pa.array([c.tobytes() for c in cells], pa.binary()),
                 pa.array(list(cells.reshape(len(v), -1)), pa.list_(pa.int64()))],
                names=["id", "copies", "label", "unit", "cells", "keys"])

    label = classes.schema["label"].dataType.simpleString()
    found = written(classes.mapInArrow(hashed, f"id long, copies long, label {label}, unit binary, cells binary, keys array<long>"), "cells")
    looks = found.select("id", "label", F.posexplode("keys").alias("place", "key"))
    met = looks.groupBy("label", "key").agg(F.count("*").alias("n"), F.min(F.col("place") % 4).alias("own")).where("n > 1 and own = 0")
    parts = met.select("label", "key", F.ceil(F.col("n") / most_rows).cast("int").alias("parts"))
    dealt = (looks.join(parts, ["label", "key"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", F.floor(F.col("place") / 4).cast("int").alias("turn"), F.least("part", "other").alias("one"),
                     F.greatest("part", "other").alias("two"), "part", "id")
             .join(found.select("id", "copies", "label", "unit", "cells"), "id"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, part = (table[c].to_numpy() for c in ("id", "copies", "part"))
        unit = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(ids), -1)
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.int64).reshape(len(ids), tables, 4)
        near = np.triu(unit @ unit.T >= least_cosine, 1)
        if table["one"][0].as_py() != table["two"][0].as_py():
            near &= part[:, None] != part[None, :]
        i, j = np.nonzero(near)
        # A pair may meet in several cells and counts in the first: in that of the smaller id if possible.
        in_i = (cells[j] == cells[i][:, :, :1]).any(2)
        in_j = (cells[i] == cells[j][:, :, :1]).any(2)
        turn = np.argmax(in_i | in_j, axis=1)
        at = np.arange(len(i))
        first = np.where(in_i[at, turn], cells[i, turn, 0], cells[j, turn, 0])
        here = (turn == table["turn"][0].as_py()) & (first == table["key"][0].as_py())
        i, j = i[here], j[here]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        joined = spanning(i, j, np.arange(len(ids)))
        to = np.arange(len(ids))
        out = [(ids[k], int(links[k]), ids[k]) for k in to[links > 0]] + [(ids[a], 0, ids[b]) for a, b in joined]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 3)], names=["id", "links", "to"])

    counted = written(dealt.groupBy("label", "key", "turn", "one", "two").applyInArrow(compare, "id long, links long, to long"), "links")
    links = counted.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(counted.select(F.col("id").alias("a"), F.col("to").alias("b")))
    result = (classes.join(links, "id", "left").join(reached, "id", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = fit.join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    apart = rows.where(~takes_part).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(apart).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
