"""Two tokenizers aligned: equal to comparing the byte ranges of all tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from likelens.llm import token_alignment
from likelens.llm.perfect_hash import PerfectHash
from likelens.llm.token_alignment import TokenAligner, align_all, align_tokenizers, byte_of_symbol

# Made up for the test: repeated words, line breaks, odd spaces, control strings and lost marks.
TEXTS = ["The cat sat on the mat.\nThe cat's hat", "  two  spaces\tand a tab \n", "naïve Ωμέγα 文字 👍🏽 x",
         "<|endoftext|> is </s> plain text", "a ▁ mark", "", None, "x", "The cat sat on the mat.\nThe cat's hat",
         "one two three " * 40]


def test_perfect_hash_numbers_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).numbers(keys[:3])) == 3


def brute_force(texts, folder):
    """Tokens by the libraries, links by comparing all byte ranges of a text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols, rows, total = byte_of_symbol(), [], Counter()

    def ranges(tokens):
        start = 0
        for i, spelling in tokens:
            yield i, start, start + len(spelling)
            start += len(spelling)

    for text in texts:
        whole = (" " + (text or "")).encode()
        a_tokens = [(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in a.encode(
            " " + text, add_special_tokens=False).ids] if text else []
        b_tokens = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                     else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        if not text or any(b"".join(x for _, x in t) != whole for t in (a_tokens, b_tokens)):
            a_tokens, b_tokens = [], []
        a_tokens, b_tokens = list(ranges(a_tokens)), list(ranges(b_tokens))
        links = [(i, j) for i, s, e in a_tokens for j, t, f in b_tokens if s < f and t < e]
        ends = sorted({e for *_, e in a_tokens} & {e for *_, e in b_tokens})
        groups = [[",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a_tokens, b_tokens)]
                  for start, end in zip([0, *ends], ends)]
        listed = ";".join("|".join(group) for group in groups)
        total.update(links)
        rows.append((len(a_tokens), len(b_tokens), len(groups), links,
                     hashlib.sha256(listed.encode()).hexdigest() if listed else ""))
    best = Counter()
    for (_, j), n in total.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, n_groups, len(links), sum(total[link] == best[link[1]] for link in links),
             sum(total[link] for link in links), digest) for n_a, n_b, n_groups, links, digest in rows]


@pytest.mark.parametrize("at_once", [1 << 23, 20])
def test_equals_comparing_all_tokens(make_docs, tokenizer_dir, monkeypatch, at_once):
    """Also when the counts are looked up in several parts."""
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    docs = make_docs([(i, text) for i, text in enumerate(TEXTS)]).repartition(3)
    rows = align_tokenizers(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"),
                            os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect()
    assert [tuple(row)[1:] for row in sorted(rows)] == brute_force(TEXTS, tokenizer_dir)


def test_long_texts_are_aligned_in_parts(tokenizer_dir, monkeypatch):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as b:
        aligner = TokenAligner(a.read(), b.read())
    text, none = "Some words, again and again.\n" * 30, pa.array([[]], token_alignment.PARTS)
    whole = [found for _, found in align_all(aligner, pa.array([aligner.encode(text)], token_alignment.PARTS))]
    monkeypatch.setattr(token_alignment, "STRETCH_CHARS", 100)
    cut = pa.array([aligner.encode(text), [], aligner.encode(text)], token_alignment.PARTS)
    rows, parts = zip(*align_all(aligner, cut, most=300))
    assert len(parts) > 3 and set(np.concatenate(rows)) == {0, 2}
    assert np.array_equal(np.concatenate([found.pairs for found in parts]), np.tile(whole[0].pairs, 2))
    assert b"".join(x for found in parts for x in found.group_lists) == bytes(whole[0].group_lists[0]) * 2
    assert not aligner.encode(text + "▁") and not list(align_all(aligner, none))


def test_empty_table(make_docs, tokenizer_dir):
    files = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_tokenizers(make_docs([]), *files).count() == 0
    assert [row["n_links"] for row in align_tokenizers(make_docs([(None, None)]), *files).collect()] == [0]
