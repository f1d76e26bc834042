"""Compressing vectors to a few bytes: product codes learned with cover trees.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in its codebook.  The codebooks are learned by Lloyd's
algorithm.  Every task keeps a cover tree of its own vectors: each node
covers a ball around one of them, and its vectors lie next to each other, so
that cumulative sums give the total of any node.  When the triangle inequality
proves that the whole ball has one nearest entry, the node is assigned at
once.  Only the others descend, down to exact comparisons.

Components are scaled to integers, so all results are exact and do not depend
on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm.joins import join_spread

PARTS, ENTRIES, ROUNDS = 4, 256, 4

#: A component x counts as floor(SCALE * x).
SCALE = 1024

#: Squared distances stay exact in double precision below this component.
LARGEST = 4096

#: Vectors in one tree; a task with more of them has several trees.
TREE_ROWS = 8192

#: The balls of a node's children are so much smaller than its own.  Balls of
#: up to LEAF_ROWS vectors are not cut further.
SHRINK, LEAF_ROWS = 0.8, 8


@dataclass
class CoverTree:
    """Points in tree order.  Node k covers the points from ``first[k]`` to
    before ``last[k]``, all within ``radius[k]`` of the first one, and its
    children are the nodes from ``child[k]`` to before ``child_end[k]``."""

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    child_end: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        spans, radius, child, child_end = [(0, len(points))], [], [], []
        for a, b in spans:  # grows while nodes are cut
            left = order[a:b]
            gap = _distance(points[left], points[left[0]])
            radius.append(gap.max())
            child.append(len(spans))
            if b - a > LEAF_ROWS and radius[-1] > 0:
                reach, balls = SHRINK * radius[-1], []
                while len(left):
                    near = gap <= reach
                    balls.append(left[near])
                    left = left[~near]
                    if len(left):
                        gap = _distance(points[left], points[left[0]])
                order[a:b] = np.concatenate(balls)
                ends = a + np.cumsum([len(x) for x in balls])
                spans.extend(zip([a, *ends[:-1].tolist()], ends.tolist()))
            child_end.append(len(spans))
        first, last = np.array(spans).T
        return cls(points[order], order, first, last, np.array(radius), np.array(child), np.array(child_end))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points with one nearest entry, as ``first``, ``last`` and
        ``entry``.  Ties go to the lower entry."""
        found, nodes = [], np.array([0])
        while len(nodes):
            squared = squared_distances(self.points[self.first[nodes]], entries)
            entry = squared.argmin(1)
            if len(entries) > 1:
                two = np.sqrt(np.partition(squared, 1, axis=1)[:, :2])
                sure = two[:, 1] - two[:, 0] > 2 * self.radius[nodes] + 1e-6
            else:
                sure = np.ones(len(nodes), bool)
            sure |= self.radius[nodes] == 0
            found.append((self.first[nodes[sure]], self.last[nodes[sure]], entry[sure]))
            nodes = nodes[~sure]
            leaf = self.child[nodes] == self.child_end[nodes]
            alone = _ranges(self.first[nodes[leaf]], self.last[nodes[leaf]])
            if len(alone):
                found.append((alone, alone + 1, squared_distances(self.points[alone], entries).argmin(1)))
            nodes = _ranges(self.child[nodes[~leaf]], self.child_end[nodes[~leaf]])
        return tuple(np.concatenate(x) for x in zip(*found))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, the number of its points and their sum."""
        first, last, entry = self.nearest(entries)
        ones = np.ones((len(self.points), 1), np.int64)
        rows = np.hstack([ones, self.points.astype(np.int64)])
        sums = np.vstack([np.zeros((1, rows.shape[1]), np.int64), rows.cumsum(0)])
        total = np.zeros((len(entries), rows.shape[1]), np.int64)
        np.add.at(total, entry, sums[last] - sums[first])
        return total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and the squared distance to it, in
        the order in which the points were given."""
        first, last, entry = self.nearest(entries)
        order = np.argsort(first)
        entry = np.repeat(entry[order], (last - first)[order])
        squared = ((self.points.astype(np.int64) - entries[entry]) ** 2).sum(1)
        back = np.argsort(self.order)
        return entry[back], squared[back]


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = (points - centre).astype(float)
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact for integers below SCALE * LARGEST."""
    a, b = points.astype(float), entries.astype(float)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to before its ``last``."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _integers(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(flat * SCALE).astype(np.int32).reshape(len(vectors), flat.size // max(len(vectors), 1))


def _planted(rows: pa.Table) -> bytes:
    """The trees of the rows' parts, as they are stored."""
    points = _integers(rows["embedding"].combine_chunks())
    trees = [CoverTree.of(np.ascontiguousarray(x)) for x in np.split(points, PARTS, axis=1)]
    return pickle.dumps([vars(tree) for tree in trees])


def _stored(trees: pa.BinaryScalar) -> list[CoverTree]:
    return [CoverTree(**fields) for fields in pickle.loads(trees.as_py())]


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with whole, finite vectors that can be cut into equal parts."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    cut = (F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0)
    return vectors.select("vec_id", "label", "embedding").filter(F.col("embedding").isNotNull() & cut & fine)


def _learn(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round: each entry moves to the mean of its vectors, rounded down."""
    width = books[0].shape[1] + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, len(books[0]), width), np.int64)
        for batch in batches:
            for block in batch.column("trees"):
                for k, tree in enumerate(_stored(block)):
                    total[k] += tree.totals(books[k])
        flat = total.reshape(-1, width)
        used = np.flatnonzero(flat[:, 0])
        columns = [pa.array(used), *(pa.array(flat[used, k]) for k in range(width))]
        yield pa.RecordBatch.from_arrays(columns, names=["slot", *(f"s{k}" for k in range(width))])

    names = [f"s{k}" for k in range(width)]
    sums = trees.select("trees").mapInArrow(add_up, ", ".join(f"{n} long" for n in ["slot", *names]))
    new = np.stack(books).reshape(-1, width - 1)
    # At most one row for each entry of each codebook.
    for slot, count, *total in sums.groupBy("slot").agg(*[F.sum(n) for n in names]).collect():
        new[slot] = np.array(total) // count
    return np.split(new, PARTS)


def compress(vectors: DataFrame) -> DataFrame:
    """A code for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Returns ``vec_id``; ``code``, two hex digits for each part; ``error``, the
    squared distance between the scaled vector and its code's entries;
    ``label_error``, the sum of it over the rows of the same label, null being
    one too; and ``codebooks_sha256``, which names the learned codebooks.

    The codebooks start as the vectors with the 256 least ids, or all if there
    are fewer.  Left out are rows whose vector is null, holds nulls or
    components that are not finite or not below 4096, or has another length
    than the one with the least id or a length that can't be cut into four.  Repeated rows
    and equal ids each get their row.  An empty table gives no rows."""
    spark = vectors.sparkSession
    settings.checkpoint_root(spark)
    usable = _usable(vectors)
    starts = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    id_type, label_type = (usable.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    length = len(starts[0]["embedding"]) if starts else PARTS
    usable = usable.filter(F.size("embedding") == length)
    points = _integers(pa.array([r["embedding"] for r in starts if len(r["embedding"]) == length], pa.list_(pa.float64())))
    books = [x.astype(np.int64) for x in np.split(points.reshape(-1, length), PARTS, axis=1)]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_blocks(batches):
            planted = pa.array([_planted(rows)], pa.binary())
            lists = [_one_list(rows[c]) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, planted], names=["vec_ids", "labels", "trees"])

    trees = usable.mapInArrow(
        plant, f"vec_ids array<{id_type}>, labels array<{label_type}>, trees binary"
    ).checkpoint()
    if starts:
        for _ in range(ROUNDS):
            books = _learn(trees, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = [t.codes(b) for t, b in zip(_stored(batch.column("trees")[k]), books)]
                digits = np.stack([entry for entry, _ in found], 1).astype(np.uint8).tobytes().hex()
                size = 2 * PARTS
                codes = [digits[i : i + size] for i in range(0, len(digits), size)]
                error = pa.array(sum(squared for _, squared in found))
                ids, labels = (batch.column(c)[k].values for c in ("vec_ids", "labels"))
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array(codes), error], names=["vec_id", "label", "code", "error"]
                )

    coded = trees.mapInArrow(encode, f"vec_id {id_type}, label {label_type}, code string, error long").checkpoint()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).checkpoint()
    text = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return join_spread(coded, by_label, by_label.count(), "label", "vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256")
    )


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches, TREE_ROWS at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        while size >= TREE_ROWS:
            rows = pa.Table.from_batches(held)
            yield rows.slice(0, TREE_ROWS)
            held = rows.slice(TREE_ROWS).to_batches()
            size -= TREE_ROWS
    if size:
        yield pa.Table.from_batches(held)


def _one_list(column: pa.ChunkedArray) -> pa.Array:
    values = column.combine_chunks()
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for each vector of ``embeddings``, with its error."""
    return compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
