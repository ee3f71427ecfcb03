import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskflow.llm import packing, wavelet_store
from riskflow.llm.jobs import BYTE_TOKENIZER
from riskflow.llm.token_ids import WordEncoder, count_token_ids
from riskflow.session import new_run_dir


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def wanted(path, texts):
    """Ids of every text by the tokenizer itself, closed by id 0."""
    tokenizer = Tokenizer.from_file(path)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_encoder_equals_the_tokenizer(path, texts):
    tokenizer, encoder, rng = Tokenizer.from_file(path), WordEncoder(path), random.Random(6)
    marks = ["a", "B'll", " ", " ", " ", "\n", "\t", "\u00a0", "\x1c", "\x85", "9", "é", "<|endoftext|>", ".", "\u2003", "日本"]
    samples = ["".join(rng.choice(marks) for _ in range(rng.randrange(12))) for _ in range(4000)]
    for text in samples + [t for t in texts if t]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_around_a_line_end(path):
    tokenizer, encoder, rng = Tokenizer.from_file(path), WordEncoder(path), random.Random(8)
    parts = ["one", "Two.", "it's", "3rd", "(x)", "été,", "日本", "\n", "\n", "\n", " ", " ", "***", "\x1f"]
    for text in ("".join(rng.choice(parts) for _ in range(rng.randrange(3, 14))) for _ in range(6000)):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_counts_of_repeated_rows(path, odd_documents, no_documents, wanted):
    found = count_token_ids(odd_documents.union(odd_documents), path).collect()
    assert sorted(map(tuple, found)) == sorted(2 * [(i, len(ids) - 1) for i, ids in enumerate(wanted)])
    assert count_token_ids(no_documents, path).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [0, 0, 0], [7] * 9, [65535, 0, 1], list(range(300)) * 3])
def test_matrix_returns_its_ids(ids):
    ids = np.array(ids, np.uint16)
    matrix = wavelet_store.WaveletMatrix.from_bytes(wavelet_store.WaveletMatrix.build(ids).to_bytes())
    assert matrix.ids().tolist() == ids.tolist()


def test_packing_places_every_id_once(path, odd_documents, no_documents, wanted):
    rows = packing.pack_documents(odd_documents, path).collect()
    docs, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2")
        docs.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
        assert r.doc_tokens == len(wanted[r.doc_id])
    assert {d: np.concatenate([i for _, i in sorted(p, key=lambda x: x[0])]).tolist() for d, p in docs.items()} == dict(enumerate(wanted))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024 and end & end - 1 == 0  # nothing to pad
    digest = {(r.doc_id, r.start): r for r in packing.piece_digest(packing.pack_documents(odd_documents, path)).collect()}
    assert all(r.ids_crc32 == crc(wanted[d][s:s + r.length]) for (d, s), r in digest.items())
    assert packing.pack_documents(no_documents, path).count() == 0


def test_hilbert_curve_moves_one_step_at_a_time():
    for dimensions, depth in ((2, 4), (3, 3)):
        points = np.stack(np.meshgrid(*[np.arange(1 << depth)] * dimensions), -1).reshape(-1, dimensions)
        keys = packing.hilbert_index(points, depth)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_wavelet_matrix():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 50, 3000), rng.integers(0, 50_000, 777), np.zeros(9, int), np.array([5]), np.array([], int)):
        matrix = wavelet_store.WaveletMatrix.from_bytes(wavelet_store.WaveletMatrix.build(ids.astype(np.uint16)).to_bytes())
        assert matrix.ids().tolist() == ids.tolist()
        assert matrix.access(np.arange(len(ids))).tolist() == ids.tolist()
        for token in {*ids[:20].tolist(), 3, 65_000}:
            places = np.flatnonzero(ids == token)
            assert matrix.count(token) == len(places)
            assert matrix.count(token, len(ids) // 2) == (places < len(ids) // 2).sum()
            assert [matrix.find(token, i) for i in range(min(5, len(places)))] == places[:5].tolist()
            with pytest.raises(IndexError):
                matrix.find(token, len(places))


def test_token_store_round_trip(spark, path, odd_documents, no_documents, wanted):
    for name, documents, shard in (("store", odd_documents, 2000), ("one-shard", odd_documents, 1 << 22)):
        folder = new_run_dir(spark, name)
        wavelet_store.write_token_store(documents, folder, path, shard_ids=shard)
        rows = sorted(wavelet_store.read_token_store(spark, folder).collect())
        starts = np.cumsum([0] + [len(w) for w in wanted]).tolist()
        assert [tuple(r) for r in rows] == [(i, starts[i], len(w), crc(w)) for i, w in enumerate(wanted)]
    folder = new_run_dir(spark, "empty-store")
    wavelet_store.write_token_store(no_documents, folder, path)
    assert wavelet_store.read_token_store(spark, folder).count() == 0
