"""Token counts and packings against the tokenizer library and exact round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import swap_packing, token_counts, token_matrices
from skyledger.llm.encoding import default_tokenizer, id_bytes
from tests.llm.rows import documents, odd_rows

TEXTS = [
    "Plain words, and some more.", "  two  spaces\n\nand\tlines  ", "don't we'll I'm", "x=1;y+=22 // 3.14",
    "naïve café — “quotes”", "日本語のテキスト", "a" * 5000, " ", "\n", "<|endoftext|> inside <|endoftext|>", "   x",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def encode(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_are_those_of_the_library(spark, library):
    rows = [(k, t, "en", "a") for k, t in enumerate(TEXTS)] + odd_rows()
    found = token_counts.token_counts(documents(spark, rows)).collect()
    expected = [(i, len((t or "").encode()), len(encode(library, t))) for i, t, *_ in rows]
    assert sorted(map(str, ((r.doc_id, r.n_bytes, r.n_tokens) for r in found))) == sorted(map(str, expected))
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)


def test_other_tokenizer_files_count_alike():
    folder = os.path.dirname(default_tokenizer())
    for name in sorted(os.listdir(folder)):
        if name.endswith(".json") and "model" in open(os.path.join(folder, name), encoding="utf-8").read(4000):
            path = os.path.join(folder, name)
            own = Tokenizer.from_file(path)
            own.no_truncation()
            for text in TEXTS:
                assert token_counts.count_tokens(path, text) == len(encode(own, text)), (name, text)


def check_packing(rows, expected, capacity):
    """Pieces rebuild each text, and each sequence is gapless and not overfull."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, spans in pieces.items():
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == expected[doc]
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    assert pieces.keys() == expected.keys()
    return len(sequences)


def test_swap_packing_loses_nothing(spark, library):
    rows = [(k, t, "en", "a") for k, t in enumerate(TEXTS * 20)]
    rows += [r for r in odd_rows() if r[0] != 9003] + [(9003, "one", None, "b")]
    found = swap_packing.packed_documents(documents(spark, rows)).collect()
    ids = {i: encode(library, t) + [0] for i, t, *_ in rows}
    sequences = check_packing(found, {i: len(x) for i, x in ids.items()}, 2048)
    lengths = np.array([r.length for r in found])
    assert -(-lengths.sum() // 2048) <= sequences <= len(swap_packing.best_fit(lengths, 2048))
    for r in found:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert r.ids_crc32 == zlib.crc32(part)
        assert r.length == 2048 or r.piece == 0


def test_local_search_only_ever_saves_bins():
    draw = np.random.default_rng(1)
    for _ in range(20):
        lengths = draw.integers(1, 101, draw.integers(1, 200))
        start = swap_packing.best_fit(lengths, 100)
        done = swap_packing.empty_bins(lengths, start, 100)
        assert sorted(k for b in done for k in b) == list(range(len(lengths)))
        assert all(lengths[b].sum() <= 100 for b in done)
        assert -(-lengths.sum() // 100) <= len(done) <= len(start)


def test_tightest_room_matches_a_plain_search():
    draw = np.random.default_rng(2)
    lengths = draw.integers(1, 65, 500)
    rooms = []
    for need in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in rooms if r >= need]
        best = min(fits) if fits else 64
        if fits:
            rooms.remove(best)
        rooms.append(best - need)
    bins = token_matrices.best_fit_decreasing(lengths, 64)
    assert sorted(64 - int(lengths[b].sum()) for b in bins) == sorted(rooms)


def test_matrices_hold_every_id(spark, library, scratch):
    rows = [(k, t, "en", "a") for k, t in enumerate(TEXTS)] + [r for r in odd_rows() if r[0] not in (None, 9003)]
    made = token_matrices.token_matrices(documents(spark, rows).coalesce(2), capacity=512, buffer_tokens=4000)
    made = token_matrices.write_matrices(made, os.path.join(scratch, "matrices"))
    texts = {i: t for i, t, *_ in rows}
    lengths = {i: len(encode(library, t)) + 1 for i, t in texts.items()}
    check_packing(token_matrices.segments(made).collect(), lengths, 512)
    parts = defaultdict(dict)
    for r in made.collect():
        kind = f"<u{r.id_width}"
        ids, places = np.frombuffer(r.input_ids, kind), np.frombuffer(r.position_ids, kind)
        assert len(ids) == len(places) == 512
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            parts[doc][start] = ids[a:b]
            assert places[a:b].tolist() == list(range(b - a))
    for doc, text in texts.items():
        joined = np.concatenate([parts[doc][s] for s in sorted(parts[doc])])
        assert joined[:-1].astype("<u4").tobytes() == id_bytes(default_tokenizer(), text or "")


def test_empty_tables_stay_empty(spark):
    none = documents(spark, [])
    assert token_counts.token_counts(none).count() == 0
    assert swap_packing.packed_documents(none).count() == 0
    assert token_matrices.token_matrices(none).count() == 0


def test_very_many_tiny_pieces_need_little_memory():
    import tracemalloc

    lengths = np.array([1] * 600 + [1099] * 1500 + [3, 5] * 40)
    tracemalloc.start()
    bins = swap_packing.empty_bins(lengths, swap_packing.best_fit(lengths, 2048), 2048)
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
    tracemalloc.stop()
    assert sorted(k for b in bins for k in b) == list(range(len(lengths)))
    assert len(bins) == 1500 and max(lengths[b].sum() for b in bins) <= 2048
