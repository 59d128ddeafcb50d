import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from likelens.llm.token_counts import prefix_token_counts
from likelens.llm.token_shards import Encoder, token_index
from likelens.llm.wavelet import WaveletMatrix

# Made up: odd spacing, foreign letters, and strings that look like control tokens.
TEXTS = ["", None, " ", "  a ", "a  b\n\tc <s></s>", "\n\n x", "▁a▁▁b", "日本語 é 😀", "a" * 300,
         "That's well-known, isn't it? Yes.. No,no.", "<|endoftext|> END", "Ünder, straße. İI",
         "word   other", " ".join(f"w{i}ing" for i in range(3000))]


def test_every_prefix_has_the_library_count(make_docs, tokenizer_dir):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = prefix_token_counts(make_docs(list(enumerate(TEXTS))), path, limit=5).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        places = range(len(text) + 1) if len(text) < 400 else random.Random(1).sample(range(len(text)), 30)
        assert all(row.prefix_tokens[i] == len(model.encode(text[:i])) for i in places)
        assert row.n_tokens == len(model.encode(text)) and row.n_bytes == len(text.encode())
        assert row.prefix_tokens[row.fitting_chars] <= 5
        assert all(n > 5 for n in row.prefix_tokens[row.fitting_chars + 1:])


def test_shards_hold_the_library_ids_in_order(make_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    docs = make_docs(list(enumerate(TEXTS))[::-1])
    rows = sorted(token_index(docs, path).collect())
    assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
    for row in rows:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_index(make_docs([]), path).count() == 0


def test_repeated_words_are_looked_up_once(tokenizer_dir, monkeypatch):
    """Also with a cache that holds few words, and for a part of a longer column."""
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    encoder.plain.most = encoder.other.most = 3
    looked_up, look_up = [], encoder.look_up
    monkeypatch.setattr(encoder, "look_up", lambda words, *rest: looked_up.extend(words) or look_up(words, *rest))
    texts = pa.array(["left out", *TEXTS, "Word word, word. " * 500])[1:]
    for _ in range(2):
        looked_up.clear()
        for text, ids in zip(texts.to_pylist(), encoder.encode(texts), strict=True):
            want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, np.uint32).tolist() == want
        assert looked_up.count("word") == 1


@pytest.mark.parametrize("ids", [
    [], [5], [0] * 9, list(range(70)), [65535, 70000, 3],
    np.random.default_rng(3).integers(0, 3, 262_144), np.random.default_rng(4).integers(0, 49408, 50_000)])
def test_wavelet_matrix_answers_like_the_plain_list(ids):
    ids = np.array(ids, np.uint32)
    matrix = WaveletMatrix(WaveletMatrix.pack(ids))
    assert len(matrix) == len(ids) and (matrix.tokens() == ids).all()
    assert matrix.count(123_456_789) == 0 and matrix.find(123_456_789) == -1
    for i in range(0, len(ids), max(1, len(ids) // 7)):
        before = int((ids[:i] == ids[i]).sum())
        assert matrix[i] == ids[i]
        assert matrix.count(int(ids[i]), i) == before
        assert matrix.find(int(ids[i]), before) == i
