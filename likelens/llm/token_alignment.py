"""Aligning two tokenizers: which tokens cover the same bytes, and how often over the whole corpus.

Documents are encoded once and their ids stored.  A first pass over these counts the pairs of tokens
that overlap.  The distinct pairs get a
minimal perfect hash, so that each task can add its counts to a dense vector, and the vectors are
summed in a tree.  A second pass aligns the documents again and looks up how common each of their
links is.  The hash stores each pair beside its count, which tells whether a looked-up pair is meant.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.llm.arrow_text import mix, pieces
from likelens.llm.corpus import documents, materialize
from likelens.llm.perfect_hash import PerfectHash
from likelens.llm.word_cache import kept_in_process

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer joins what stands on the two sides of such a space.
CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
STRETCH_CHARS = 1 << 20
#: How token ids are stored; both vocabularies have fewer than 65,536.
IDS = np.dtype("<u2")
PARTS = pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())]))
#: Distinct pairs are hashed in so many parts: two vocabularies have some million pairs that overlap.
SEGMENTS = 64
#: Counts of at most this many pairs (16 bytes each) are sent to the executors at once.
PAIRS_AT_ONCE = 1 << 23
#: So many count vectors are added up in one task of the tree.
FAN_IN = 16
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
           "count_sum bigint, groups_sha256 string")


def byte_of_symbol() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, reversed.

    Printable Latin-1 characters stand for themselves, all other bytes for characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


@dataclass
class Alignment:
    """The tokens of some texts, and their links in the order of the bytes that they share."""

    a_tokens: np.ndarray  # per text
    b_tokens: np.ndarray
    groups: np.ndarray
    links: np.ndarray
    pairs: np.ndarray  # per link: the a id in the upper 32 bits, the b id in the lower ones
    group_lists: list[memoryview]  # per text: "a1,a2|b1;a3|b2;"


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (a) with a ``sentencepiece`` one that adds a space (b)."""

    def __init__(self, a_definition: str, b_model: bytes):
        import sentencepiece
        import tiktoken

        definition, symbols = json.loads(a_definition), byte_of_symbol()
        vocabulary, special = definition["model"]["vocab"], {t["content"] for t in definition["added_tokens"]}
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in vocabulary.items()
                 if token not in special}
        merged = [vocabulary["".join(pair)] for pair in definition["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        if max(len(self.a_bytes), len(self.b_bytes)) > 1 << 16:
            raise ValueError("a vocabulary has over 65,536 ids")
        self.a_sizes = np.array(list(map(len, self.a_bytes)))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        #: Each id as text, followed by a comma or, at the end of a group, by what ends it.
        self.symbols = pa.array([f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
                                + [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"])

    def encode(self, text: str | None) -> list[dict[str, bytes]]:
        """Both tokenizers' ids for each part of a text; none if they don't spell it out."""
        parts = []
        for part in cut(text, STRETCH_CHARS) if text else ():
            whole = (" " + part).encode()
            a = self.a.encode_to_numpy(" " + part, disallowed_special=())
            b = self.b.encode(part)
            if any(b"".join(map(table.__getitem__, ids)) != whole for table, ids in (
                    (self.a_bytes, a.tolist()), (self.b_bytes, b))):
                return []
            parts.append({"a": a.astype(IDS).tobytes(), "b": np.array(b, IDS).tobytes()})
        return parts

    def align(self, a: pa.BinaryArray, b: pa.BinaryArray) -> Alignment:
        """Align the parts of texts by the ids that each has."""
        (a, a_tokens), (b, b_tokens) = stored_ids(a), stored_ids(b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        text_ends = np.append(0, a_ends)[np.cumsum(a_tokens)]

        # Every stretch of bytes between two token ends belongs to one token of each side: a link.
        ends = np.zeros(text_ends[-1] + 1, np.uint8)
        ends[a_ends] |= 1
        ends[b_ends] |= 2
        stops = np.flatnonzero(ends)
        a_end, b_end, group_end = ends[stops] & 1 == 1, ends[stops] & 2 == 2, ends[stops] == 3
        a_place, b_place, group = (np.cumsum(end) - end for end in (a_end, b_end, group_end))
        text = np.searchsorted(text_ends, stops)

        # In a group's list its b ids follow its a ids; the groups stand in order.
        a_before = np.append(0, a_place[group_end] + 1)
        b_before = np.append(0, b_place[group_end] + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_before[group[a_end]]] = 2 * a + group_end[a_end]
        order[np.arange(len(b)) + a_before[group[b_end] + 1]] = (
            2 * (b + len(self.a_bytes)) + group_end[b_end])
        listed = self.symbols.take(pa.array(order)).cast(pa.large_string())
        _, offsets, content = listed.buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(a_tokens + b_tokens))].tolist()
        content = memoryview(content or b"")
        return Alignment(
            a_tokens, b_tokens, np.bincount(text[group_end], minlength=len(a_tokens)),
            np.bincount(text, minlength=len(a_tokens)), a[a_place] << 32 | b[b_place],
            [content[start:end] for start, end in zip(bounds, bounds[1:])])


def cut(text: str, most: int) -> list[str]:
    """Parts of at least ``most`` characters that are aligned like the whole text.

    The cuts are at single spaces between ASCII letters and remove these, since both tokenizers see
    a space before each text anyway.  A text without such spaces stays whole.
    """
    parts, start = [], 0
    while len(text) - start > most and (space := CUT.search(text, start + most)):
        parts.append(text[start:space.start()])
        start = space.end()
    return [*parts, text[start:]]


def stored_ids(ids: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and how many each element has."""
    bounds = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1]
    content = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return content.view(IDS).astype(np.int64), np.diff(bounds) // IDS.itemsize


def encode_batches(batches: Iterator[pa.RecordBatch], aligner) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, most=STRETCH_CHARS):
        encoded = [aligner().encode(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(encoded, PARTS)], ["doc_id", "parts"])


def align_all(aligner: TokenAligner, parts: pa.ListArray,
              most: int = STRETCH_CHARS) -> Iterator[tuple[np.ndarray, Alignment]]:
    """Align encoded texts, some at a time; with the row of each aligned part."""
    rows = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
    a, b = parts.flatten().flatten()
    ends, start = np.cumsum(pc.binary_length(a).to_numpy(), dtype=np.int64), 0
    while start < len(rows):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield rows[start:stop], aligner.align(a[start:stop], b[start:stop])
        start = stop


def segment_of(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.view(np.uint64)) % np.uint64(SEGMENTS)).astype(np.int64)


def add_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge lists of pairs and their counts."""
    pairs, place = np.unique(np.concatenate([pairs for pairs, _ in counts]), return_inverse=True)
    totals = np.zeros(len(pairs), np.int64)
    np.add.at(totals, place, np.concatenate([n for _, n in counts]))
    return pairs, totals


def count_pairs(batches: Iterator[pa.RecordBatch], aligner, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in a partition; a pair comes twice if there are very many."""
    def rows(counts):
        pairs, n = add_up(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(segment_of(pairs), pa.int32()), pa.array(pairs), pa.array(n)], ["segment", "pair", "n"])

    counts, size = [], 0
    for batch in batches:
        for _, found in align_all(aligner(), batch["parts"]):
            counts.append(np.unique(found.pairs, return_counts=True))
            size += len(counts[-1][0])
            if size > most:
                counts = [add_up(counts)]
                size = len(counts[0][0])
                if size > most // 2:
                    yield rows(counts)
                    counts, size = [], 0
    if counts:
        yield rows(counts)


def hash_segment(pairs: pa.Table) -> pa.Table:
    """The perfect hash of one segment's distinct pairs, with the pairs in the order of their numbers."""
    keys = pairs["pair"].to_numpy()
    found = PerfectHash.build(keys.view(np.uint64))
    ordered = np.empty_like(keys)
    ordered[found.numbers(keys.view(np.uint64))] = keys
    return pa.table({"segment": pairs["segment"][:1], "size": pa.array([len(keys)], pa.int64()),
                     "bits": pa.array([found.bits.tobytes()]), "levels": pa.array([found.level_words.tobytes()]),
                     "pairs": pa.array([ordered.tobytes()])})


class PairTable:
    """The pairs of some segments, their places in one dense vector and, once known, their counts."""

    def __init__(self, hashes: list):
        self.hashes, self.starts, start = {}, {}, 0
        for row in hashes:
            self.hashes[row["segment"]] = PerfectHash(np.frombuffer(row["bits"], np.uint64),
                                                      np.frombuffer(row["levels"], np.int64))
            self.starts[row["segment"]] = start
            start += row["size"]
        self.pairs = np.frombuffer(b"".join(row["pairs"] for row in hashes), np.int64)
        self.counts = np.zeros(start, np.int64)

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair in the vector, or -1 for one that is not in these segments."""
        places, segments = np.full(len(pairs), -1), segment_of(pairs)
        by_segment = np.argsort(segments, kind="stable")
        bounds = np.searchsorted(segments[by_segment], np.arange(SEGMENTS + 1))
        for segment, found in self.hashes.items():
            rows = by_segment[bounds[segment]:bounds[segment + 1]]
            number = found.numbers(pairs[rows].view(np.uint64))
            places[rows] = np.where(number < 0, -1, number + self.starts[segment])
        return np.where(self.pairs[places] == pairs, places, -1)


def count_vector(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    """A partition's counts as one dense vector."""
    from pyspark import TaskContext

    counts = np.zeros(len(table.value.pairs), np.int64)
    for batch in batches:
        places = table.value.places(batch["pair"].to_numpy())
        np.add.at(counts, places[places >= 0], batch["n"].to_numpy()[places >= 0])
    yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()),
                                      pa.array([counts.tobytes()])], ["part", "counts"])


def sum_vectors(vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in vectors["counts"])
    return pa.table({"part": vectors["part"][:1], "counts": pa.array([total.tobytes()])})


def tree_sum(counted: DataFrame, table, parts: int) -> np.ndarray:
    """Count all pairs in dense vectors, one for each partition, and add these in a tree."""
    vectors = counted.mapInArrow(lambda batches: count_vector(batches, table), "part int, counts binary")
    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = vectors.select((F.col("part") % parts).alias("part"), "counts").groupBy(
            "part").applyInArrow(sum_vectors, "part int, counts binary")
    return np.frombuffer(vectors.first()["counts"], np.int64)


def look_up(batches: Iterator[pa.RecordBatch], aligner, table, best: np.ndarray,
            last: bool) -> Iterator[pa.RecordBatch]:
    """Align documents again and add what a table knows about their links to ``n_best, count_sum``."""
    for batch in batches:
        totals, lists = np.zeros((len(batch), 6), np.int64), [None] * len(batch)
        for rows, found in align_all(aligner(), batch["parts"]):
            places = table.value.places(found.pairs)
            counts = np.append(table.value.counts, 0)[places]  # a place of -1 counts nothing
            top = (places >= 0) & (counts == best[found.pairs & 0xFFFFFFFF])
            ends = np.append(0, np.cumsum(found.links))
            n_best, count_sum = (np.diff(np.append(0, np.cumsum(x))[ends]) for x in (top, counts))
            np.add.at(totals, rows, np.stack(
                [found.a_tokens, found.b_tokens, found.groups, found.links, n_best, count_sum], axis=1))
            for row, listed in zip(rows, found.group_lists):
                if listed:  # the separator at the end is left out unless more follows
                    if lists[row]:
                        lists[row].update(b";")
                    lists[row] = lists[row] or hashlib.sha256()
                    lists[row].update(listed[:-1])
        totals[:, 4] += batch["n_best"].to_numpy()
        totals[:, 5] += batch["count_sum"].to_numpy()
        digests = pa.array([groups.hexdigest() if groups else "" for groups in lists])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *map(pa.array, totals.T), digests, *([] if last else [batch["parts"]])],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
             *([] if last else ["parts"])])


def pair_counts(encoded: DataFrame, aligner) -> tuple[list, np.ndarray]:
    """Count the links of all encoded documents.

    Returns broadcast tables that hold each distinct pair once, and the highest count of each b id.
    """
    send = encoded.sparkSession.sparkContext.broadcast
    counted = materialize(encoded.select("parts").mapInArrow(
        lambda batches: count_pairs(batches, aligner), "segment int, pair bigint, n bigint"), "alignment-pairs")
    hashes = materialize(counted.select("segment", "pair").distinct().groupBy("segment").applyInArrow(
        hash_segment, "segment int, size bigint, bits binary, levels binary, pairs binary"), "alignment-hashes")
    groups, size = [[]], 0
    for row in hashes.select("segment", "size").orderBy("segment").collect():
        if groups[-1] and size + row["size"] > PAIRS_AT_ONCE:
            groups.append([])
            size = 0
        groups[-1].append(row["segment"])
        size += row["size"]
    tables, best = [], np.zeros(1 << 16, np.int64)
    for segments in groups:
        table = PairTable(hashes.where(F.col("segment").isin(segments)).collect())
        if segments:
            table.counts = tree_sum(counted.where(F.col("segment").isin(segments)),
                                    send(table), counted.rdd.getNumPartitions())
        np.maximum.at(best, table.pairs & 0xFFFFFFFF, table.counts)
        tables.append(send(table))
    return tables, best


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align two tokenizers on every document and tell how common its links are in the corpus.

    ``a_file`` defines a byte-level BPE tokenizer (JSON), ``b_file`` a ``sentencepiece`` model that
    puts a space before each text; the other tokenizer gets the same space.  Two tokens are linked if
    they share bytes; offsets where tokens of both end cut a text into groups.

    Returns a row per input row: ``doc_id``, the numbers of tokens ``n_a, n_b``, ``n_groups,
    n_links``, how many links are the most common one of their b token (``n_best``, ties included),
    the sum of the links' corpus-wide counts ``count_sum`` and the digest ``groups_sha256`` of
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that a tokenizer changes, count as
    having no tokens: zeros and an empty digest.  Rows with a null or repeated ``doc_id`` are
    documents like others.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        definition, model = a.read(), b.read()
    name = f"aligner {zlib.crc32(definition.encode())} {zlib.crc32(model)}"

    def aligner() -> TokenAligner:
        return kept_in_process(name, lambda: TokenAligner(definition, model))

    encoded = materialize(docs.select("doc_id", "text").mapInArrow(
        lambda batches: encode_batches(batches, aligner),
        "doc_id bigint, parts array<struct<a: binary, b: binary>>"), "alignment-ids")
    tables, best = pair_counts(encoded, aligner)
    found = encoded.select("doc_id", "parts", F.lit(0).cast("bigint").alias("n_best"),
                        F.lit(0).cast("bigint").alias("count_sum"))
    for i, table in enumerate(tables):
        last = i == len(tables) - 1
        found = found.mapInArrow(
            lambda batches, table=table, last=last: look_up(batches, aligner, table, best, last),
            ALIGNED + ("" if last else ", parts array<struct<a: binary, b: binary>>"))
    return found


def align_tokenizers_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a word-piece tokenizer on the stored documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
