"""Joining documents whose word shingles overlap, by vertical partitioning.

The global order of shingles is that of their hashes.  It is cut into so
many fragments that two documents alike enough must agree on one whole
fragment.  Documents that share a fragment form candidate clusters; inside
these the overlaps are counted fragment by fragment and summed per pair.
Nothing is approximate: a pair over the threshold always meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm.batches import send_texts_in_small_batches
from skyledger.llm.components import components

#: Pairs link when 100 * intersection >= PERCENT * union.
PERCENT = 90
WORDS = 3

#: Shingles that one task compares at most, about; larger clusters are
#: compared block by block.
BLOCK_SHINGLES = 1_000_000

#: A table of up to so many rows of two numbers is sent to all executors.
BROADCAST_ROWS = 1_000_000

#: Each size class is this much wider than the one before.
CLASS_RATIO = 1.5

#: So many more fragments are cut than a pair can differ in.  Those with few
#: shingles, which say little, can then mostly be left out.
MORE_FRAGMENTS = 1.25

#: Fragments in which overlaps are counted.
COUNTED = 8

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_draw = np.random.default_rng(17).integers
_BYTES = _draw(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _draw(1, 1 << 63, 1 << 16, np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = _draw(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; no two inputs give the same output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """For each text, the ordered distinct hashes of its runs of ``words``
    words, A-Z in lower case; of the whole text if it has fewer; none if it
    has no word."""
    raw = [(t or "").encode("utf-8", "replace").lower() + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    inside = ~_SPACE[data]
    begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(begins):
        return [np.empty(0, np.uint64) for _ in texts]
    ends = np.flatnonzero(~inside & np.append(False, inside[:-1]))
    lengths = ends - begins
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    word = mix(np.add.reduceat(_BYTES[data[inside]] * _PLACES[place & 0xFFFF], starts) + lengths.astype(np.uint64))
    of_text = np.searchsorted(begins, np.cumsum([0, *map(len, raw)]))
    runs = len(word) - words + 1
    if runs > 0:
        run = np.zeros(runs, np.uint64)
        for k in range(words):
            run += word[k : k + runs] * _STEPS[k]
        run = mix(run)
    found = []
    for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
        if b - a >= words:
            found.append(np.unique(run[a : b - words + 1]))
        elif b > a:
            found.append(mix((word[a:b] * _STEPS[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def set_id(shingles: np.ndarray) -> int | None:
    """One number for the whole set; none for an empty one."""
    return int(mix(shingles + np.uint64(7)).sum().view(np.int64)) if len(shingles) else None


@cache
def class_start(k: int) -> int:
    """The least set size of class ``k``."""
    return 1 if k == 0 else max(class_start(k - 1) + 1, int(class_start(k - 1) * CLASS_RATIO))


def fragment_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of some of the set's fragments; linked sets have one in common.

    Linked sets of a and b shingles differ in at most (a + b)(100 - p)/(100 + p),
    and so in no more fragments.  Fragments have one order for all sets: those
    with most shingles first.  If each set gives one fragment more than it can
    differ in, the first that the two share is among those of both.

    The number of fragments must be the same for both sets.  It goes by the
    class of the larger one, so a set takes part in every class that a larger
    partner can have."""
    size, c = len(shingles), 0
    if not size:
        return shingles
    while class_start(c + 1) <= size:
        c += 1
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1))))
    largest = 100 * size // percent
    keys = []
    while class_start(c) <= largest:
        most = class_start(c + 1) - 1
        count = int((2 * most * (100 - percent) // (100 + percent) + 1) * MORE_FRAGMENTS)
        cuts = np.searchsorted(
            (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), np.arange(count + 1, dtype=np.uint64)
        )
        salt = mix(np.arange(count, dtype=np.uint64) + np.uint64(c << 32))
        found = mix(sums[cuts[1:]] - sums[cuts[:-1]] + salt)
        differing = (size + min(most, largest)) * (100 - percent) // (100 + percent)
        keys.append(found[np.lexsort((found, -np.diff(cuts)))[: differing + 1]])
        c += 1
    return np.concatenate(keys)


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the position of the first set that links lead to.

    Goes from set to set and compares each with those not yet reached.
    Overlaps are counted per fragment of the shingle order and summed; the
    rest is skipped once nobody left can come to the threshold."""
    sizes = np.array([len(s) for s in sets])
    root = np.full(len(sets), -1)
    if len(sets) == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([0, 0 if 100 * both >= percent * (sizes.sum() - both) else 1])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    token = token.astype(np.int32)
    of = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    order = np.argsort(token, kind="stable")
    holders, starts = of[order], np.searchsorted(token[order], np.arange(token.max() + 2))
    own = np.split(token, np.cumsum(sizes)[:-1])
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], waiting = seed, [seed]
        while waiting:
            x = waiting.pop()
            left = root < 0
            if not left.any():
                break
            shared = np.zeros(len(sets), np.int64)
            need = -(-percent * (sizes + sizes[x]) // (100 + percent))
            parts = np.array_split(own[x], min(COUNTED, len(own[x])))
            ahead = len(own[x])
            for part in parts:
                held = np.concatenate([holders[starts[t] : starts[t + 1]] for t in part.tolist()])
                shared += np.bincount(held, minlength=len(sets))
                ahead -= len(part)
                left &= shared + ahead >= need
                if not left.any():
                    break
            new = np.flatnonzero(left & (shared >= need))
            root[new] = seed
            waiting += new.tolist()
    return root


def _sent_if_small(rows: DataFrame, count: int) -> DataFrame:
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def link_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The component of each document in the graph of linked pairs.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least
    ``doc_id`` that links lead to.  Null texts and texts without a word have 0
    shingles and stay alone, and so do texts linked with nothing.  Repeated
    rows link like other copies, rows without ``doc_id`` with nothing but
    copies.  Other columns are left out."""
    settings.checkpoint_root(docs.sparkSession)
    send_texts_in_small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                sets = shingle_sets(batch.column("text").to_pylist(), words)
                keys = [fragment_keys(s, percent) for s in sets]
                node = [set_id(s) for s in sets]
                cuts = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(node, pa.int64()),
                        pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(keys).view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "node", "keys"],
                )

    profiles = (
        docs.select("doc_id", "text")
        .mapInArrow(profile, f"doc_id {id_type}, n_shingles long, node long, keys array<long>")
        .checkpoint()
    )
    # Equal sets are one node from here on.
    nodes = profiles.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    least = F.expr("min(node) over (partition by key)")
    candidates = components(keyed.select(F.col("node").alias("a"), least.alias("b")).filter("a != b"))
    clusters = candidates.union(candidates.select("root", "root").distinct()).toDF("node", "cluster")
    links = _links(docs, profiles, clusters, percent, words)
    found = components(links)

    size = found.count()
    placed = profiles.drop("keys").join(_sent_if_small(found, size), "node", "left")
    placed = placed.withColumn("_class", F.coalesce("root", "node"))
    classes = placed.filter("_class is not null").groupBy("_class").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("_rows")
    )
    # Most classes are one document; only the others need the join.
    shared = classes.filter("_rows > 1").select("_class", "component_id").checkpoint()
    return placed.join(_sent_if_small(shared, shared.count()), "_class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links(docs: DataFrame, profiles: DataFrame, clusters: DataFrame, percent: int, words: int) -> DataFrame:
    """Edges ``a``, ``b`` that join the linked nodes of each cluster.

    A cluster with many shingles is split into blocks, and every two blocks
    meet in one task."""
    sizes = profiles.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    members = sizes.join(clusters, "node").checkpoint()
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tiles = (
        members.join(blocks, "cluster")
        .select("doc_id", "cluster", own.alias("own"), other)
        .select("doc_id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    tiles = tiles.checkpoint()
    texts = docs.select("doc_id", "text").join(_sent_if_small(tiles, tiles.count()), "doc_id")

    def compare(rows: pa.Table) -> pa.Table:
        sets = [s for s in shingle_sets(rows["text"].to_pylist(), words) if len(s)]
        nodes = np.array([set_id(s) for s in sets], np.int64)
        roots = linked_groups(sets, percent) if len(sets) > 1 else np.arange(len(sets))
        return pa.table({"a": nodes, "b": nodes[roots]})

    return texts.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
