"""Exact token counts of every prefix of a text, so budgets need no second encoding.

Byte-pair merges depend only on the neighbourhood: a sequence of pieces is how the tokenizer splits
a text exactly if it splits every two neighbours that way.  So the last piece of a prefix is the
piece that gets on with the last piece of what comes before it, and the count follows from the count
there.  One pass over a word gives the counts of all its prefixes.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.llm.arrow_text import pieces
from likelens.llm.corpus import documents
from likelens.llm.word_cache import WordCache, kept_in_process

LIMIT = 4096
#: Words with the spaces before them, line breaks, and spaces before either a break or the end.
WORDS = re.compile(r"\n| *[^ \n]+| +")
COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint, fitting_chars bigint"


class PrefixCounter:
    """Prefix counts for a ``sentencepiece`` byte-pair model whose pieces never span two words."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        pieces_ = [self.model.id_to_piece(i).replace("▁", " ") for i in ids if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
            or self.model.is_unused(i))]
        if any("\n" in piece or " " in piece.lstrip(" ") for piece in pieces_):
            raise ValueError("the model has pieces that span words or lines")
        self.vocabulary = set(pieces_)
        #: How long pieces with the same last two characters are, the longest first.
        self.lengths: dict[str, list[int]] = {}
        for length, ending in sorted({(len(p), p[-2:]) for p in pieces_ if len(p) > 1}, reverse=True):
            self.lengths.setdefault(ending, []).append(length)
        self.together: dict[tuple[str, str], bool] = {}
        self.steps = WordCache(lambda word: self.count_steps([word])[0])

    def stands(self, before: str, piece: str) -> bool:
        """Whether the model keeps ``before`` and ``piece`` apart and each of them whole."""
        if len(self.together) > 1_000_000:
            self.together.clear()
        # A line break can't merge; it keeps off the space that is put before each text.
        found = self.model.encode("\n" + before + piece, out_type=str)[2:]
        wanted = [x.replace(" ", "▁") for x in (before, piece) if x]
        self.together[before, piece] = found == wanted
        return found == wanted

    def count_steps(self, words: list[str]) -> list[bytes]:
        """By how much each character of each word changes the number of tokens.

        Sorted words share their beginnings, which are then worked out once.
        """
        vocabulary, together, lengths = self.vocabulary, self.together, self.lengths
        last, counts, steps, known, found = [""], [0], [], "", []
        for word in words:
            same = 0
            for a, b in zip(known, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:], counts[same + 1:], steps[same:]
            for end in range(same + 1, len(word) + 1):
                for length in (*lengths.get(word[end - 2:end], ()), 1) if end > 1 else (1,):
                    if length > end:
                        continue
                    piece = word[end - length:end]
                    if piece in vocabulary:
                        before = last[end - length]
                        stands = together.get((before, piece))
                        if stands or stands is None and self.stands(before, piece):
                            count = counts[end - length] + 1
                            break
                else:  # a character outside the vocabulary becomes its bytes and never merges
                    piece, count = "", counts[end - 1] + len(word[end - 1].encode())
                last.append(piece)
                steps.append(count - counts[-1])
                counts.append(count)
            known = word
            found.append(array("i", steps).tobytes())
        return found

    def learn(self, words: set[str]) -> None:
        """Work out those of some words together that are not known yet."""
        fresh = sorted(w for w in words if w not in self.steps and w not in self.steps.old)
        for word, steps in zip(fresh, self.count_steps(fresh)):
            self.steps.put(word, steps)

    def prefix_counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of the first ``i`` characters of a text given by its words."""
        steps = np.frombuffer(b"".join(map(self.steps.__getitem__, words)), np.int32)
        counts = np.cumsum(steps, dtype=np.int32)
        counts[0] = 0  # the space before the text is no token by itself
        return counts


def text_words(text: str | None) -> list[str]:
    """A text's words, with the space that the model puts before it; none for an empty text."""
    return WORDS.findall(" " + text.replace("▁", " ")) if text else []


def count_batches(batches: Iterator[pa.RecordBatch], model: bytes, limit: int,
                  keep: bool) -> Iterator[pa.RecordBatch]:
    counter = kept_in_process(f"counter {zlib.crc32(model)}", lambda: PrefixCounter(model))
    for batch in pieces(batches, most=4 << 20):
        rows, texts = [], [text_words(text) for text in batch["text"].to_pylist()]
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
        counter.learn({word for words in texts for word in words})
        for words, n_bytes in zip(texts, sizes):
            counts = counter.prefix_counts(words) if words else np.zeros(1, np.int32)
            fitting = np.flatnonzero(counts <= limit)[-1] if counts.max() > limit else len(counts) - 1
            rows.append((n_bytes, int(counts[-1]), int(fitting))
                        + ((counts,) if keep else ()))
        columns = [pa.array(column) for column in zip(*rows)]
        names = ["n_bytes", "n_tokens", "fitting_chars", "prefix_tokens"][:len(columns)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *names])


def prefix_token_counts(docs: DataFrame, model_file: str, limit: int = LIMIT,
                        keep: bool = True) -> DataFrame:
    """Token counts of every document and all its prefixes, without begin or end tokens.

    Returns ``doc_id, n_bytes, n_tokens, fitting_chars`` with one row per input row: the longest
    prefix of at most ``limit`` tokens has ``fitting_chars`` characters.  With ``keep`` there is also
    ``prefix_tokens``, whose element ``i`` is the count of the first ``i`` characters; ask it with
    ``tokens_of_prefix``.  Null and empty texts have no tokens.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    schema = COUNTS + (", prefix_tokens array<int>" if keep else "")
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: count_batches(batches, model, limit, keep), schema)


def tokens_of_prefix(chars: int):
    """Tokens of a document's first ``chars`` characters, or of all if it has fewer."""
    return F.get("prefix_tokens", F.least(F.lit(chars), F.size("prefix_tokens") - 1))


def token_counts_job(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of the stored documents and tell which exceed the limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = prefix_token_counts(documents(spark, data_dir),
                                 os.path.join(folder, "piece_bpe_32k.model"), keep=False)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"),
                         "fitting_chars")
