"""Token ids of a corpus as searchable binary shards.

Documents are put in order of their ids by ranges, encoded, and packed into shards of some million
tokens.  A shard is one wavelet matrix with the documents it holds; Spark's writer commits the
shards, so a task that is lost and repeated leaves no second copy.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likelens.llm.arrow_text import pieces
from likelens.llm.corpus import documents
from likelens.llm.wavelet import WaveletMatrix
from likelens.llm.word_cache import WordCache, kept_in_process
from likelens.session import job_folder

END_ID = 1
#: A shard is closed once it holds so many tokens.
SHARD_TOKENS = 1 << 21
SHARD = "part int, shard int, doc_ids array<bigint>, doc_tokens array<bigint>, content binary"
#: Western European letters, which any tokenizer keeps together, and at most one mark.
LETTERS_AND_MARK = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
#: Text bytes encoded at a time: each word is looked up once in them, however often it occurs.
ENCODED_BYTES = 1 << 23


class Encoder:
    """Encodes texts word by word, for a tokenizer that drops white space between words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.plain = WordCache(lambda word: self.encode_each([word])[word])
        self.other = WordCache(lambda word: self.encode_each([word])[word])

    def encode_each(self, words: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {word: np.array(encoded.ids, np.uint32).tobytes() for word, encoded in zip(words, found)}

    def encode_plain(self, words: list[str]) -> dict[str, bytes]:
        """Encode distinct words of letters in one go, which takes half the time."""
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, np.uint32)
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
        if len(ends) != len(words):  # the tokenizer marks words otherwise
            return self.encode_each(words)
        content = ids.tobytes()
        return {word: content[start:end] for word, start, end in zip(words, [0, *ends], ends)}

    @staticmethod
    def look_up(words: list[str], cache: WordCache,
                encode: Callable[[list[str]], dict[str, bytes]]) -> list[bytes]:
        """The ids of distinct words, encoding together those that the cache lacks."""
        absent = [word for word in words if word not in cache]
        found = {word: cache.old[word] for word in absent if word in cache.old}
        found |= encode([word for word in absent if word not in found])
        ids = [found[word] if word in found else cache[word] for word in words]
        cache.put_all(found)
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers.

        A plain word and the full stop or comma behind it are encoded apart and without case.
        """
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        is_plain = pc.match_substring_regex(words, LETTERS_AND_MARK)
        plain = pc.utf8_rtrim(pc.utf8_lower(words.filter(is_plain)), ".,").dictionary_encode()
        other = words.filter(pc.invert(is_plain)).to_pylist()
        # Each word is two entries of one list: itself, and its mark or nothing.
        entries = [b"", *self.look_up([".", ","], self.other, self.encode_each),
                   *self.look_up(plain.dictionary.to_pylist(), self.plain, self.encode_plain),
                   *self.look_up(other, self.other, self.encode_each)]
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        pairs = np.zeros((len(words), 2), np.int64)
        pairs[is_plain, 0] = 3 + plain.indices.to_numpy()
        pairs[~is_plain, 0] = len(entries) - len(other) + np.arange(len(other))
        for entry, mark in enumerate(".,", 1):
            pairs[is_plain & pc.ends_with(words, mark).to_numpy(zero_copy_only=False), 1] = entry
        sizes = np.array([len(entry) // 4 for entry in entries])
        starts = np.cumsum(sizes) - sizes
        used = pairs[coded.indices.to_numpy()].ravel()
        ends = np.concatenate([[0], np.cumsum(sizes[used])])
        places = np.arange(ends[-1]) + np.repeat(starts[used] - ends[:-1], sizes[used])
        ids = np.frombuffer(b"".join(entries), np.uint32)[places]
        bounds = ends[2 * (split.offsets.to_numpy() - split.offsets[0].as_py())]
        return [ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]


def pack_shards(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Encode one partition's documents in order and pack them into shards."""
    from pyspark import TaskContext

    encoder = kept_in_process(f"encoder {zlib.crc32(definition.encode())}",
                              lambda: Encoder(definition))
    part, end = TaskContext.get().partitionId(), np.array([END_ID], np.uint32).tobytes()
    shard, doc_ids, encoded, size = 0, [], [], 0

    def packed() -> pa.RecordBatch:
        content = WaveletMatrix.pack(np.frombuffer(b"".join(encoded), np.uint32))
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([shard], pa.int32()),
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([[len(x) // 4 for x in encoded]], pa.list_(pa.int64())),
            pa.array([content], pa.binary())], ["part", "shard", "doc_ids", "doc_tokens", "content"])

    for batch in pieces(batches, most=ENCODED_BYTES):
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
            doc_ids.append(doc_id)
            encoded.append(ids + end)
            size += len(encoded[-1]) // 4
            if size >= SHARD_TOKENS:
                yield packed()
                shard, doc_ids, encoded, size = shard + 1, [], [], 0
    if doc_ids:
        yield packed()


def write_token_shards(docs: DataFrame, definition: str, path: str) -> None:
    """Write the shards of all documents to the new folder ``path``, in ascending ``doc_id`` order.

    ``definition`` is the JSON of a tokenizer from the ``tokenizers`` library that drops white
    space.  Every document ends with id 1, also an empty or null one, which has no other.  Null
    ids come first; rows that repeat an id each keep their place, texts in ascending order.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text")
     .repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(lambda batches: pack_shards(batches, definition), SHARD)
     .write.parquet(path))


def read_shard_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack shards and give each document its place and checksum."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = WaveletMatrix(row["content"]).tokens().astype("<u4")
            ends = np.cumsum(row["doc_tokens"], dtype=np.int64)
            starts = ends - row["doc_tokens"]
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                pa.array(ends - starts), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document as found in the shards: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all shards.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    sizes = shards.select("part", "shard", F.aggregate(
        "doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    before = lambda window: F.coalesce(
        F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (sizes.groupBy("part").agg(F.sum("size").alias("size"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    starts = (sizes.withColumn("in_part", before(Window.partitionBy("part").orderBy("shard")))
              .join(parts, "part")
              .select("part", "shard", (F.col("part_start") + F.col("in_part")).alias("start")))
    # One row per shard: a few million for a corpus of a hundred terabytes.
    return shards.join(starts, ["part", "shard"]).mapInArrow(
        read_shard_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents as token shards in the shared folder and return the index read from them."""
    path = job_folder(docs.sparkSession, "token-shards")
    with open(tokenizer_file, encoding="utf-8") as file:
        write_token_shards(docs, file.read(), path)
    return read_token_index(docs.sparkSession, path)


def token_index_job(spark: SparkSession, data_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and write the stored documents; the tokenizers' folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_index(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
