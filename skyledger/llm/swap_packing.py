"""Packing documents into training sequences by swap-based local search.

Texts become token ids, cut only where they are longer than a sequence.  The
pieces are dealt at random into shards of bounded size.  Each shard starts
from a best-fit packing in arrival order and then empties its least filled
sequences: it moves pieces out, or exchanges one or two for a shorter one of
another sequence.  Every step raises the sum of squared fills.  A shard ends
with the fewest sequences that any packing could have when its free room is
less than one sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import settings
from skyledger.llm.batches import send_texts_in_small_batches
from skyledger.llm.encoding import default_tokenizer, id_bytes

CAPACITY = 2048
SHARD_PIECES = 8_192

#: Gifts that are tried on all other bins at once.
_TRIED_AT_ONCE = 64

#: Texts whose ids are handed back to Spark at once.
_AT_ONCE = 500


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Token ids of each text followed by ``end_id``, in pieces of at most
    ``capacity``.  All pieces of a text but the first are full.  ``ids`` are
    little-endian unsigned 32-bit numbers, ``start`` counts the ids before
    the piece.  A null text counts as empty and gives one piece that holds
    ``end_id`` alone."""
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(low, _AT_ONCE)
                row, piece, start, ids = [], [], [], []
                for k, text in enumerate(part.column("text")):
                    own = id_bytes(path, text.as_py() or "") + end
                    n = len(own) // 4
                    at = [0, *range((n - 1) % capacity + 1, n, capacity), n]
                    for p, (a, b) in enumerate(zip(at, at[1:])):
                        row.append(k)
                        piece.append(p)
                        start.append(a)
                        ids.append(own[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` in bins, in the given order, each into the bin
    with the least room that takes it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []  # the rooms that some bin has, in order
    for k, need in enumerate(lengths.tolist()):
        at = bisect_left(rooms, need)
        if at == len(rooms):
            bins.append([])
            b, room = len(bins) - 1, capacity
        else:
            room = rooms[at]
            b = with_room[room].pop()
            if not with_room[room]:
                del rooms[at]
        bins[b].append(k)
        if room - need:
            if not with_room[room - need]:
                insort(rooms, room - need)
            with_room[room - need].append(b)
    return bins


def gifts(held: list[int], lengths: np.ndarray) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """One or two of the pieces ``held``, and their length together.  Choices
    of the same length do the same, so there is one of each: at most as many
    as a bin has places, however many pieces it holds."""
    sizes: dict[int, list[int]] = {}
    for k in held:
        sizes.setdefault(int(lengths[k]), []).append(k)
    # Two pieces of one length are enough to have every pair.
    few = [k for same in sizes.values() for k in same[:2]]
    found: dict[int, tuple[int, ...]] = {}
    for group in chain(((k,) for k in few), combinations(few, 2)):
        found.setdefault(int(sum(lengths[k] for k in group)), group)
    return list(found.values()), np.array(list(found))


def empty_bins(lengths: np.ndarray, bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Dissolve bins by moves and exchanges with other underfull bins.

    Bins are taken up from the least filled on.  Each gives one or two pieces
    away, for nothing or for one shorter piece, in the step that adds most to
    the sum of squared fills; a bin with no such step left stays as it is and
    may take pieces later.  Ends when the free room left is less than one
    bin, which no packing can better, or when every bin has had its turn."""
    bins = [list(b) for b in bins]
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    owner = np.empty(len(lengths), np.int64)
    for b, held in enumerate(bins):
        owner[held] = b
    free = int(capacity * len(bins) - fill.sum())
    waiting = [(int(f), b) for b, f in enumerate(fill) if f < capacity]
    heapify(waiting)
    while waiting and free >= capacity:
        size, giver = heappop(waiting)
        if size != fill[giver]:  # it took or gave pieces since
            if fill[giver] < capacity and size < fill[giver]:
                heappush(waiting, (int(fill[giver]), giver))
            continue
        takers = np.flatnonzero(fill < capacity)
        takers = takers[takers != giver]
        items = np.array([k for b in takers.tolist() for k in bins[b]], np.int64)
        while held := bins[giver]:
            groups, totals = gifts(held, lengths)
            room, best = capacity - fill, (0, None, None)
            for back, into in ((np.zeros(len(takers), np.int64), takers), (lengths[items], owner[items])):
                if not len(into):
                    continue
                for low in range(0, len(groups), _TRIED_AT_ONCE):
                    more = totals[low : low + _TRIED_AT_ONCE, None] - back
                    # Half of what the step adds to the sum of squares.
                    gain = more * (fill[into] - fill[giver] + more)
                    gain[(more <= 0) | (more > room[into])] = 0
                    g, i = divmod(int(gain.argmax()), len(into))
                    if gain[g, i] > best[0]:
                        best = (int(gain[g, i]), low + g, (into is not takers, i))
            if not best[0]:
                break
            group, (exchange, i) = groups[best[1]], best[2]
            taker = int(owner[items[i]] if exchange else takers[i])
            change = int(lengths[list(group)].sum())
            for k in group:
                held.remove(k)
                bins[taker].append(k)
                owner[k] = taker
            if exchange:
                k = int(items[i])
                bins[taker].remove(k)
                held.append(k)
                owner[k] = giver
                change -= int(lengths[k])
                items = np.delete(items, i)
            items = np.append(items, group).astype(np.int64)
            fill[taker] += change
            fill[giver] -= change
        if not bins[giver]:
            fill[giver] = capacity  # gone: it takes nothing any more
            free -= capacity
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Give each row of ``pieces`` (``length`` from 1 to ``capacity``) a
    ``sequence_id`` and its ``offset`` there.  All columns stay; no two
    sequences share an id, and a sequence's rows lie without gaps from 0.

    ``pieces`` is read twice, once to count it, so pass a stored or
    checkpointed table.  An empty table gives an empty result."""
    shards = max(1, math.ceil(pieces.count() / shard_pieces))
    schema = StructType(list(pieces.schema.fields)).add("sequence_id", "long").add("offset", "long")
    names = schema.names

    def arrange(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy().astype(np.int64)
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        order = np.concatenate([np.array(b) for b in bins])
        sizes = np.array([len(b) for b in bins])
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = (key[0].as_py() << 32) + np.repeat(np.arange(len(bins)), sizes)
        out = rows.take(pa.array(order)).append_column("sequence_id", pa.array(ids, pa.int64()))
        return out.append_column("offset", pa.array(before - before[first], pa.int64())).select(names)

    shard = F.pmod(F.xxhash64(*[c for c in ("doc_id", "piece") if c in pieces.columns]), F.lit(shards))
    return pieces.withColumn("_shard", shard).groupBy("_shard").applyInArrow(arrange, schema)


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.  The
    ids themselves follow from :func:`token_pieces`."""
    settings.checkpoint_root(docs.sparkSession)
    send_texts_in_small_batches(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests.checkpoint(), capacity)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into training sequences of 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
