"""Packed token-id matrices for training, written as Parquet rows.

Each task packs the texts it reads, a bounded buffer at a time, so ids are
never shuffled.  Pieces go longest first into the fullest sequence that
takes them; a segment tree over the free rooms finds it.  One output row is
one row of the training matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.encoding import byte_bpe, default_tokenizer, id_bytes

CAPACITY = 2048
BUFFER_TOKENS = 4_000_000

#: Matrix rows handed back to Spark at once.
_AT_ONCE = 1000


class Rooms:
    """Bins by free room, with a segment tree to find the tightest fit.

    A node holds the largest room with a bin below it, or -1."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [-1] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, value: int) -> None:
        node, tree = room + self.size, self.tree
        tree[node] = value
        while node > 1:
            node >>= 1
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def put(self, room: int, bin_: int) -> None:
        if not self.bins[room]:
            self._mark(room, room)
        self.bins[room].append(bin_)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, bin)`` with the least room >= need."""
        node, tree = need + self.size, self.tree
        if tree[node] < 0:
            # Up to the first subtree to the right that has a bin, then down its left side.
            while node > 1 and (node & 1 or tree[node + 1] < 0):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if tree[2 * node] >= 0 else 2 * node + 1
        room = node - self.size
        bin_ = self.bins[room].pop()
        if not self.bins[room]:
            self._mark(room, -1)
        return room, bin_


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by bin."""
    bins: list[list[int]] = []
    rooms = Rooms(capacity)
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        found = rooms.take(need)
        if found is None:
            bins.append([])
            found = capacity, len(bins) - 1
        room, bin_ = found
        bins[bin_].append(k)
        if room > need:
            rooms.put(room - need, bin_)
    return bins


def token_matrices(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int | None = None,
    buffer_tokens: int = BUFFER_TOKENS,
) -> DataFrame:
    """Rows of packed ids from ``docs`` (``doc_id``, ``text``).

    Each text is followed by ``end_id``, the last id of the vocabulary if not
    given.  Longer ones are cut into pieces of ``capacity`` and a rest; no id
    is lost.  A row has

    - ``sequence_id``: unique, any number;
    - ``n_tokens``: ids before the padding;
    - ``id_width``: bytes per id, 2 if the vocabulary allows, else 4;
    - ``input_ids``: ``capacity`` little-endian ids, padded with ``end_id``;
    - ``position_ids``: ``capacity`` positions of the same width, which start
      again at 0 with each segment and in the padding;
    - ``cumulative_lengths``: 0 and the end of each segment;
    - ``doc_ids``, ``starts``: each segment's document and its offset there.

    A null text counts as empty: a segment with ``end_id`` alone.  Repeated
    rows are packed each; an empty table gives no rows."""
    path = tokenizer or default_tokenizer()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = byte_bpe(path).vocab_size
        end = vocab - 1 if end_id is None else end_id
        kind = np.dtype("<u2" if max(vocab - 1, end, capacity) < 1 << 16 else "<u4")
        made, task = 0, TaskContext.get().partitionId() << 32

        def flush(ids: list[np.ndarray], starts: list[int], of: list[pa.Array]) -> Iterator[pa.RecordBatch]:
            nonlocal made
            bins = best_fit_decreasing(np.array([len(x) for x in ids]), capacity)
            docs_of = pa.concat_arrays(of)
            for low in range(0, len(bins), _AT_ONCE):
                part = bins[low : low + _AT_ONCE]
                rows = np.full((len(part), capacity), end, kind)
                places = np.zeros((len(part), capacity), kind)
                ends = []
                for r, held in enumerate(part):
                    at = [0]
                    for k in held:
                        n = len(ids[k])
                        rows[r, at[-1] : at[-1] + n] = ids[k]
                        places[r, at[-1] : at[-1] + n] = counting[:n]
                        at.append(at[-1] + n)
                    places[r, at[-1] :] = counting[: capacity - at[-1]]
                    ends.append(at)
                order = [k for held in part for k in held]
                cuts = pa.array(np.cumsum([0, *map(len, part)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(task + made + np.arange(len(part)), pa.int64()),
                        pa.array([at[-1] for at in ends], pa.int32()),
                        pa.array([kind.itemsize] * len(part), pa.int32()),
                        pa.array([x.tobytes() for x in rows], pa.binary()),
                        pa.array([x.tobytes() for x in places], pa.binary()),
                        pa.array(ends, pa.list_(pa.int32())),
                        pa.ListArray.from_arrays(cuts, docs_of.take(pa.array(order, pa.int64()))),
                        pa.ListArray.from_arrays(cuts, pa.array([starts[k] for k in order], pa.int64())),
                    ],
                    names=names,
                )
                made += len(part)

        counting = np.arange(capacity, dtype=kind)
        ids, starts, of, held = [], [], [], 0
        for batch in batches:
            for k, text in enumerate(batch.column("text")):
                own = np.frombuffer(id_bytes(path, text.as_py() or ""), "<u4")
                own = np.append(own, end).astype(kind)
                cuts = range(0, len(own), capacity)
                ids += [own[a : a + capacity] for a in cuts]
                starts += cuts
                of += [batch.column("doc_id").slice(k, 1)] * len(cuts)
                held += len(own)
                if held >= buffer_tokens:
                    yield from flush(ids, starts, of)
                    ids, starts, of, held = [], [], [], 0
        if ids:
            yield from flush(ids, starts, of)

    schema = (
        "sequence_id long, n_tokens int, id_width int, input_ids binary, position_ids binary, "
        f"cumulative_lengths array<int>, doc_ids array<{id_type}>, starts array<long>"
    )
    names = [c.strip().split(" ")[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(matrices, schema)


def write_matrices(matrices: DataFrame, path: str) -> DataFrame:
    """Write the rows under ``path`` for a data loader and read them back.
    ``path`` must not exist yet."""
    matrices.write.parquet(path)
    return matrices.sparkSession.read.parquet(path)


def segments(matrices: DataFrame) -> DataFrame:
    """One row per segment: ``doc_id``, ``start``, ``length``,
    ``sequence_id``, ``offset``."""
    ends = F.col("cumulative_lengths")
    return matrices.select("sequence_id", ends, F.posexplode(F.arrays_zip("doc_ids", "starts")).alias("k", "s")).select(
        F.col("s.doc_ids").alias("doc_id"),
        F.col("s.starts").alias("start"),
        (F.get(ends, F.col("k") + 1) - F.get(ends, "k")).alias("length"),
        "sequence_id",
        F.get(ends, "k").alias("offset"),
    )


def corpus_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as rows of a training matrix of 2048 ids."""
    return token_matrices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
