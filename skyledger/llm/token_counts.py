"""Token counts of whole documents by the whole-token shortcut.

Most pre-tokens of real text are single tokens.  Which vocabulary strings
encode alone as one token is proved once per worker by encoding each of
them.  A pre-token among these counts as one; only the rest are merged.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.encoding import (
    COMMON_END,
    PRE_TOKEN,
    UnitMemo,
    byte_bpe,
    byte_letters,
    default_tokenizer,
    over_units,
)

_PIECES = regex.compile(PRE_TOKEN)


def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode as one token."""
    bpe, letters = byte_bpe(path), byte_letters()
    if not bpe.cuttable:
        return frozenset()
    proved = set()
    for token in bpe.tokenizer.get_vocab(with_added_tokens=False):
        try:
            text = bytes(letters[c] for c in token).decode()
        except (KeyError, UnicodeDecodeError):  # part of a character
            continue
        if max(text) < COMMON_END and _PIECES.fullmatch(text) and len(bpe.ids(text)) == 1:
            proved.add(text)
    return frozenset(proved)


@functools.lru_cache(maxsize=2)
def _count_memo(path: str) -> UnitMemo:
    bpe, whole = byte_bpe(path), whole_tokens(path)

    def count(unit: str) -> int:
        if unit in whole:
            return 1
        if not bpe.cuttable or not unit or max(unit) >= COMMON_END or any(a in unit for a in bpe.added):
            return len(bpe.ids(unit))
        return sum(1 if p in whole else len(bpe.ids(p)) for p in _PIECES.findall(unit))

    return UnitMemo(count)


def count_tokens(path: str, text: str) -> int:
    return sum(over_units(byte_bpe(path), _count_memo(path), text))


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_bytes`` of
    UTF-8, ``n_tokens`` without special tokens around the text, and whether
    they are more than ``limit``.  A null text counts as empty: 0 and 0.
    Repeated rows stay, other columns are left out."""
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_tokens(path, t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
        .mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, for budgeting a training mix."""
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
