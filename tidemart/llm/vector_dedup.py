"""Near-duplicate embeddings by PCA-ordered tiles with early stopping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components, spanning_links
from tidemart.llm.rows import ROW, identified, python_ready, stored

STEP = 8  # dimensions that are added between two tests of the bound
SLACK = 1e-9  # more than rotation and bounds can be off


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(-1, width)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes of the unit vectors, the one with the largest sum of squares first.

    Each task adds up its products; only width x width sums reach the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column(0), width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for row in cells.collect():
        total[row["cell"]] = row["value"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def cut_tiles(vectors: DataFrame, axes: np.ndarray, tile_rows: int) -> DataFrame:
    """Order the vectors of each group along the first axis and cut them into tiles.

    A tile is one row: its group, the range of its first coordinates, and its nodes, weights and vectors.
    """
    width = len(axes)
    first = axes[:, 0]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(3), width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(x @ first / np.linalg.norm(x, axis=1))],
                                             names=["group", "node", "weight", "vector", "along"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rest = yield from tiles(rows if rest is None else pa.concat_tables([rest, rows]), last=False)
        if rest is not None:
            yield from tiles(rest, last=True)

    def tiles(rows: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        """The tiles of sorted rows; returns those that may go on in the next batch."""
        groups = rows["group"].to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for first_row, end_row in zip(borders, borders[1:]):
            for start in range(first_row, end_row, tile_rows):
                end = min(start + tile_rows, end_row)
                if end == len(groups) and end - start < tile_rows and not last:
                    return rows.slice(start)
                own = rows.slice(start, end - start)
                nodes, weights, along = (own[c].to_numpy() for c in ("node", "weight", "along"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups[start:start + 1]), pa.array(nodes[:1]), pa.array(along[:1]), pa.array(along[-1:]),
                     pa.array([nodes.tobytes()], pa.binary()), pa.array([weights.tobytes()], pa.binary()),
                     pa.array([matrix(own["vector"].combine_chunks(), width).tobytes()], pa.binary())],
                    names=["group", "tile", "low", "high", "nodes", "weights", "vectors"])
        return rows.slice(len(groups))

    return (vectors.select("group", "node", "weight", "vector")
            .mapInArrow(project, "group long, node long, weight long, vector array<double>, along double")
            .repartitionByRange("group", "along", "node").sortWithinPartitions("group", "along", "node")
            .mapInArrow(cut, "group long, tile long, low double, high double, nodes binary, weights binary, vectors binary"))


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two tiles whose cosine is at least ``least``.

    Products are added up along the axes, leading ones first. What the remaining axes can still
    add is at most the product of both remainders' lengths; a pair is given up once that isn't
    enough, and the tiles once no pair is left. Survivors are checked on the vectors themselves.
    """
    sizes = [np.linalg.norm(x, axis=1) for x in (a, b)]
    u, v = (x @ axes / n[:, None] for x, n in zip((a, b), sizes))
    rest = [np.sqrt(np.maximum((x[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1], 0)) for x in (u, v)]
    width = u.shape[1]
    total = u[:, :STEP] @ v[:, :STEP].T
    done = min(STEP, width)
    bound = np.outer(rest[0][:, done], rest[1][:, done]) if done < width else 0.0
    i, j = np.nonzero(total + bound >= least - SLACK)
    total = total[i, j]
    while done < width and len(i):
        end = min(done + STEP, width)
        total = total + np.einsum("ij,ij->i", u[i, done:end], v[j, done:end])
        bound = rest[0][i, end] * rest[1][j, end] if end < width else 0.0
        alive = total + bound >= least - SLACK
        i, j, total, done = i[alive], j[alive], total[alive], end
    near = np.einsum("ij,ij->i", a[i], b[j]) / (sizes[0][i] * sizes[1][j]) >= least
    return i[near], j[near]


def compare_tiles(tiles: DataFrame, axes: np.ndarray, least: float) -> DataFrame:
    """``node, links, tied``: the weight of each node's partners in a pair of tiles, and a node it is connected to.

    Tiles meet only inside their group, and only if their ranges along the first axis are close
    enough: vectors of cosine c are at most sqrt(2 - 2c) apart in any direction.
    """
    reach = float(np.sqrt(max(2 - 2 * least, 0)) + SLACK)
    width = len(axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes, weights = ([np.frombuffer(row[f"{k}{s}"], "<i8") for s in ("", "_b")] for k in ("nodes", "weights"))
                a, b = (np.frombuffer(row[f"vectors{s}"]).reshape(-1, width) for s in ("", "_b"))
                i, j = close_pairs(a, b, axes, least)
                if row["tile"] == row["tile_b"]:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                ends = np.concatenate([nodes[0][i], nodes[1][j]])
                linked, place = np.unique(ends, return_inverse=True)
                links = np.bincount(place, np.concatenate([weights[1][j], weights[0][i]])).astype(np.int64)
                _, tied = spanning_links(nodes[0][i], nodes[1][j])
                yield pa.RecordBatch.from_arrays([pa.array(linked), pa.array(links), pa.array(tied)], names=["node", "links", "tied"])

    span = tiles.select("group", "tile", "low", "high")
    other = span.toDF("group", "tile_b", "low_b", "high_b")
    pairs = span.join(other, "group").where((F.col("tile") == F.col("tile_b")) | (
        (F.struct("low", "tile") < F.struct("low_b", "tile_b")) & (F.col("low_b") - F.col("high") <= reach))).select("tile", "tile_b")
    data = tiles.select("tile", "nodes", "weights", "vectors")
    return (pairs.join(data, "tile").join(data.toDF("tile_b", "nodes_b", "weights_b", "vectors_b"), "tile_b")
            .mapInArrow(run, "node long, links long, tied long"))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           group_column: str = "label", least: float = 0.98, tile_rows: int = 1024) -> DataFrame:
    """Link vectors of one group with a cosine of at least ``least`` and label what is connected.

    Vectors that are null, zero or have a null or non-finite component link with nothing, nor do
    those without a group; only vectors of one length are compared. Equal vectors of a group are
    compared once, with their number as weight. Repeated ids count as separate vectors.

    Returns for every row the id, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable) and ``kept`` (it is the row's own).
    """
    source = stored(python_ready(identified(vectors, id_column, vector_column, group_column)).select(
        *ROW, F.col(id_column).alias("id"), F.col(group_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector")),
        "vector-rows")
    fit = source.where(F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0))
    classes = stored(fit.groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("weight"))
                     .withColumn("node", F.monotonically_increasing_id())
                     .withColumn("group", F.xxhash64("label", F.size("vector"))), "vector-classes")
    found = None
    for width in sorted(r[0] for r in classes.select(F.size("vector")).distinct().collect()):
        own = classes.where(F.size("vector") == width)
        axes = principal_axes(own, width)
        tiles = stored(cut_tiles(own, axes, tile_rows), "vector-tiles")
        part = compare_tiles(tiles, axes, least)
        found = part if found is None else found.union(part)
    if found is None:
        return source.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                             F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("tied").alias("b"))).toDF("node", "component")
    named = classes.join(links, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = named.join(smallest, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return source.join(labels, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
