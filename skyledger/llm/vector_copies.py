"""Near-duplicate vectors, found with randomly rotated binary codes.

A vector is rotated at random and kept as the signs of its components, one
bit each, with a correction factor: how much of the vector its signs hold.
The signs of one vector and a coarse, randomly rounded form of another give
an unbiased estimate of their inner product with a known error (RaBitQ, Gao
and Long, 2024).  Only codes travel to the buckets in which vectors meet.
Pairs whose error bound stays below the threshold end there; the others are
recomputed exactly from the vectors themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm.components import components
from skyledger.llm.joins import join_spread
from skyledger.llm.shingle_join import mix

LEAST_COSINE = 0.95

#: A pair exactly at the threshold misses every bucket at most this often.
MISSED = 0.001

#: Buckets hold about so many vectors.  In one task, at most about twice
#: TILE_ROWS are compared; larger groups are compared block by block.
BUCKET_ROWS, TILE_ROWS = 1024, 2048

#: Width of the error bound.  A pair falls outside with a chance of less than
#: one in a million near the threshold.
BOUND = 1.9

#: Steps on either side of zero in the coarse form, which takes 4 bits.
STEPS = 7


@cache
def rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(length).normal(size=(length, length)))[0]


@cache
def planes(length: int, count: int) -> np.ndarray:
    return np.random.default_rng(length + 1).normal(size=(length, count))


def tables_and_bits(rows: int, least: float) -> tuple[int, int]:
    """How many bucket tables there are, and from how many bits a bucket's
    number is made in each."""
    bits = max(0, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)))
    together = (1 - math.acos(least) / math.pi) ** bits
    return (1 if bits == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))), bits


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(units: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signs (packed bits), coarse form (packed half bytes), the signs'
    correction factor and the coarse form's step.  The rounding is drawn from
    the vector's own number, so a repeated task gives the same codes."""
    turned = units @ rotation(units.shape[1])
    step = np.abs(turned).max(1) / STEPS
    draws = mix(nodes.view(np.uint64)[:, None] + np.arange(units.shape[1], dtype=np.uint64)) / 2.0**64
    level = np.clip(np.floor(turned / step[:, None] + draws), -STEPS, STEPS).astype(np.int8) + STEPS
    level = np.pad(level.astype(np.uint8), ((0, 0), (0, level.shape[1] % 2)), constant_values=STEPS)
    factor = np.abs(turned).sum(1) / math.sqrt(units.shape[1])
    return np.packbits(turned > 0, axis=1), level[:, ::2] * np.uint8(16) + level[:, 1::2], factor, step


def estimates(signs: np.ndarray, levels: np.ndarray, factor: np.ndarray, step: np.ndarray, length: int):
    """Estimated cosines of all pairs, and how far each row's may be off."""
    bits = np.unpackbits(signs, axis=1, count=length).astype(np.float32) * 2 - 1
    coarse = np.stack([levels >> 4, levels & 15], 2).reshape(len(levels), -1)[:, :length]
    coarse = (coarse.astype(np.float32) - STEPS) * step[:, None].astype(np.float32)
    cosine = (bits / (factor[:, None] * math.sqrt(length)).astype(np.float32)) @ coarse.T
    off = BOUND * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(length - 1, 1))
    return cosine, off


def first_reached(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row it leads to."""
    root = np.arange(len(links))
    busy = np.flatnonzero(links.sum(1) > links.diagonal())
    if len(busy):
        inner, reached = links[np.ix_(busy, busy)], np.arange(len(busy), dtype=np.int32)
        while True:
            least = np.where(inner, reached, np.int32(len(busy))).min(1)
            least = np.minimum(least, reached)
            least = least[least]
            if (least == reached).all():
                break
            reached = least
        root[busy] = busy[reached]
    return root


def _tiled(rows: DataFrame, group: str) -> DataFrame:
    """Rows with the tile in which they meet others of their group: ``i`` and
    ``j``, two of the group's blocks, and ``own``, the row's block.  Only
    groups of more than TILE_ROWS have several."""
    large = rows.groupBy(group).count().filter(F.col("count") > TILE_ROWS)
    large = large.select(group, F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("blocks")).checkpoint()
    placed = join_spread(rows, large, large.count(), group, "node", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    return placed.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "other")


def _codes(nodes: DataFrame, least: float) -> DataFrame:
    """The code of each vector, and the buckets it goes to."""
    tables, bits = tables_and_bits(nodes.count(), least)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for length in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == length))
                units, node = unit_vectors(rows.column("embedding")), rows.column("node").to_numpy()
                signs, levels, factor, step = encode(units, node)
                sides = (units @ planes(length, tables * bits) > 0).reshape(len(units), tables, bits)
                places = (sides << np.arange(bits)).sum(2) + (np.arange(tables) << bits)
                keys = mix((places + (length << 48)).astype(np.uint64)).view(np.int64)
                cuts = pa.array(np.arange(0, keys.size + 1, tables), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(node),
                        pa.ListArray.from_arrays(cuts, pa.array(keys.ravel())),
                        pa.array(np.full(len(node), length, np.int32)),
                        pa.array([x.tobytes() for x in signs], pa.binary()),
                        pa.array([x.tobytes() for x in levels], pa.binary()),
                        pa.array(factor.astype(np.float32)),
                        pa.array(step.astype(np.float32)),
                    ],
                    names=["node", "keys", "length", "signs", "levels", "factor", "step"],
                )

    columns = "node long, keys array<long>, length int, signs binary, levels binary, factor float, step float"
    return nodes.select("node", "embedding").mapInArrow(code, columns).checkpoint()


def _candidates(codes: DataFrame, least: float) -> DataFrame:
    """Edges between vectors that the estimates cannot tell apart from linked
    ones: each vector and the first one that such pairs lead to."""

    def compare(rows: pa.Table) -> pa.Table:
        node = rows["node"].to_numpy()
        length = rows["length"][0].as_py()
        signs, levels = (
            np.frombuffer(b"".join(rows[c].to_pylist()), np.uint8).reshape(len(node), -1) for c in ("signs", "levels")
        )
        cosine, off = estimates(signs, levels, rows["factor"].to_numpy(), rows["step"].to_numpy(), length)
        near = cosine >= (least - off[:, None]).astype(np.float32)
        root = first_reached(near | near.T)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": node[linked], "b": node[root[linked]]})

    keyed = codes.select("node", F.explode("keys").alias("key"), "length", "signs", "levels", "factor", "step")
    return _tiled(keyed, "key").groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def _exact_links(members: DataFrame, least: float) -> DataFrame:
    """``node``, ``links`` and ``root`` from exact cosines, for the members of
    each ``cluster``; a vector has one row for each tile it is in."""

    def compare(rows: pa.Table) -> pa.Table:
        node, copies, own = (rows[c].to_numpy() for c in ("node", "copies", "own"))
        units = unit_vectors(rows["embedding"].combine_chunks())
        near = np.vstack([units[k : k + 512] @ units.T >= least for k in range(0, len(units), 512)])
        np.fill_diagonal(near, False)
        if rows["i"][0] != rows["j"][0]:
            near &= own[:, None] != own
        links = np.array([copies[x].sum() for x in near], np.int64)
        return pa.table({"node": node, "links": links, "root": node[first_reached(near)]})

    tiles = _tiled(members, "cluster").groupBy("cluster", "i", "j")
    return tiles.applyInArrow(compare, "node long, links long, root long").checkpoint()


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links between the rows of ``vectors`` (``vec_id``, ``embedding``) whose
    cosine is at least ``least``.

    Returns ``vec_id``; ``n_links``, the number of other rows linked with it;
    ``component_id``, the least ``vec_id`` that links lead to, its own
    included; and ``kept``, true where that is the row's own.  Equal vectors
    count as links but are compared once.

    Rows link with nothing if their vector is null, empty or all zeros, or
    holds nulls or components that are not finite, and if their ``vec_id`` is
    null.  Vectors of different lengths don't link.  Repeated rows are copies
    like others.  Other columns are left out."""
    settings.checkpoint_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fine = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.when(fine, F.xxhash64("embedding")).alias("node"))
    nodes = (
        rows.filter("node is not null")
        .groupBy("node")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .checkpoint()
    )
    near = components(_candidates(_codes(nodes, least), least))
    clusters = near.union(near.select("root", "root").distinct()).toDF("node", "cluster")
    exact = _exact_links(nodes.join(clusters, "node").select("node", "copies", "embedding", "cluster"), least)

    links = exact.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(exact.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = (
        nodes.select("node", "first_id", "copies")
        .join(links, "node", "left")
        .join(roots, "node", "left")
        .filter("copies > 1 or links > 0")
        .select(
            "node",
            "first_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
        .checkpoint()
    )
    least_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    placed = join_spread(linked, least_ids, least_ids.count(), "root", "node").select("node", "n_links", "component_id")
    found = join_spread(rows.select("vec_id", "node"), placed, linked.count(), "node", "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate ``embeddings``, one vector of each to keep."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
