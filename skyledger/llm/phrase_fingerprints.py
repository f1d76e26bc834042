"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest run of
words that has not been a phrase before.  Texts that share much content
share many phrases.  The minimum hashes of the phrase set are the
fingerprint, and the share of equal places in two fingerprints estimates how
alike the phrase sets are.
"""

from __future__ import annotations

import hashlib
import math
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Minimum hashes in a fingerprint; each is kept as four hexadecimal digits.
HASHES = 128

#: Words longer than this are parsed in parts, so that text without spaces
#: has phrases too.
LONGEST_WORD = 24
PART = 4

#: Documents per task when neighbours are brought together.
BLOCK_ROWS = 8192

_draw = np.random.default_rng(5).integers
_FACTORS = (_draw(0, 1 << 31, HASHES) * 2 + 1).astype(np.uint32)
_SHIFTS = _draw(0, 1 << 32, HASHES).astype(np.uint32)
_NOTHING = np.full(HASHES, 0xFFFFFFFF, np.uint32)


def words(text: str) -> list[str]:
    found = text.split(" ")
    if len(max(found, key=len)) <= LONGEST_WORD:
        return found
    return [w[k : k + PART] if len(w) > LONGEST_WORD else w
            for w in found for k in (range(0, len(w), PART) if len(w) > LONGEST_WORD else (0,))]


class Parse:
    """Phrases of a text so far; a copy can go on with another ending."""

    def __init__(self, seen: frozenset | set = frozenset(), phrase: str = "", lowest: np.ndarray = _NOTHING):
        self.seen, self.phrase, self.lowest = set(seen), phrase, lowest

    def copy(self) -> Parse:
        return Parse(self.seen, self.phrase, self.lowest)

    def read(self, text: str) -> Parse:
        seen, phrase, new = self.seen, self.phrase, []
        for word in words(text):
            phrase = f"{phrase} {word}"
            if phrase not in seen:
                seen.add(phrase)
                new.append(phrase)
                phrase = ""
        self.phrase = phrase
        self._add(new)
        return self

    def _add(self, phrases: list[str]) -> None:
        for low in range(0, len(phrases), 1024):
            part = phrases[low : low + 1024]
            hashes = np.fromiter((crc32(p.encode("utf-8", "replace")) for p in part), np.uint32, len(part))
            hashes ^= hashes >> np.uint32(15)
            each = (hashes[:, None] * _FACTORS + _SHIFTS).min(0)
            self.lowest = np.minimum(self.lowest, each)

    def signature(self) -> np.ndarray:
        """Includes the phrase that the end of the text broke off."""
        if self.phrase:
            self._add([self.phrase])
        # The last bits of a product spread well only after a second mix.
        mixed = self.lowest * np.uint32(2654435769)
        return (mixed >> np.uint32(16)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def fingerprint(text: str | None) -> np.ndarray:
    """An empty text has no phrase and is like other empty texts alone."""
    return Parse().read(text).signature() if text else Parse().signature()


def with_last_quarter(text: str, following: str) -> tuple[str, np.ndarray, np.ndarray]:
    """``text`` with its last quarter replaced by as much of the beginning
    of ``following``; the fingerprints of both.  Their common start is parsed
    once."""
    cut = len(text) - len(text) // 4
    edited = text[:cut] + following[: len(text) // 4]
    space = text.rfind(" ", 0, cut)
    if space < 0 or len(text) // 4 == 0:
        return edited, fingerprint(text), fingerprint(edited)
    start = Parse().read(text[:space])
    other = start.copy()
    return edited, start.read(text[space + 1 :]).signature(), other.read(edited[space + 1 :]).signature()


def neighbour_fingerprints(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fingerprints of all texts and of a known edit of each.

    ``docs`` has ``doc_id`` (a whole number) and ``text``.  The edit replaces
    the last quarter by the beginning of the next text in ascending order of
    ``doc_id``, the first following the last.  ``near_edited`` and
    ``near_next`` (0 to 1) are the likeness to the edited and the next text.

    Each task gets a range of ids and the first row of the next range.  A null
    text counts as empty.  Rows with equal ids follow each other by text.
    Rows without ``doc_id`` have no place in the order and are left out."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.filter(F.col("doc_id").isNotNull())
    count, least = docs.agg(F.count("*"), F.min("doc_id")).first()
    parts = max(1, math.ceil(count / block_rows))
    starts = [least or 0]
    if parts > 1:
        shares = [k / parts for k in range(1, parts)]
        cuts = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * parts))).first()[0]
        starts = sorted({*starts, *cuts})

    @F.pandas_udf("array<long>")
    def blocks(ids: pd.Series) -> pd.Series:
        """Twice the row's block; for the first of a block, also twice the
        block before and 1."""
        own = np.searchsorted(starts, ids, side="right") - 1
        first = np.asarray(starts)[own] == ids
        return pd.Series([[2 * b, 2 * ((b - 1) % len(starts)) + 1] if f else [2 * b] for b, f in zip(own, first)])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.append_column("lent", pa.array(rows["place"].to_numpy() % 2))
        rows = rows.sort_by([("lent", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
        own = rows.num_rows - int(rows["lent"].to_numpy().sum())
        out, text, following = [], rows["text"][0].as_py(), None
        marks, nexts = [], None
        for k in range(own):
            following = rows["text"][k + 1].as_py() if k + 1 < rows.num_rows else text
            edited, mark, edited_mark = with_last_quarter(text, following)
            marks.append(mark)
            out.append((len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                        mark.tobytes().hex(), edited_mark.tobytes().hex(), likeness(mark, edited_mark)))
            text = following
        nexts = [*marks[1:], fingerprint(text)]
        columns = [pa.array(list(c)) for c in zip(*out)] or [pa.array([], t) for t in kinds]
        near_next = pa.array([likeness(a, b) for a, b in zip(marks, nexts)], pa.float64())
        return pa.Table.from_arrays([rows["doc_id"].slice(0, own), *columns, near_next], names=names)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64()]
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [c.split(" ")[0] for c in schema.split(", ")]
    placed = docs.select("doc_id", "text", F.explode(blocks("doc_id")).alias("place"))
    grouped = placed.withColumn("block", F.expr("place div 2")).groupBy("block")
    return grouped.applyInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, with how far they survive an edit."""
    return neighbour_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
