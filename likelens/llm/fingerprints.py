"""Document fingerprints of a size that follows the document's, for texts of very unequal length.

A text's shingles are its runs of 16 bytes, lower-cased.  A fingerprint keeps the hashes below a
fixed share of all hashes, whatever the text, so a passage leaves the same hashes in a note and in a
book, and the fingerprint of several texts together is the union of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likelens.llm.arrow_text import STEP, mix, pieces, text_bytes
from likelens.llm.corpus import documents

SHINGLE_BYTES = 16
#: One shingle in so many is kept.
SCALE = 32
#: Hashes have 48 bits and are written as twelve hexadecimal digits.
BITS = 48
#: Long texts are hashed by stretches of so many bytes.
STRETCH_BYTES = 1 << 20


def shingle_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of 16 bytes; fewer bytes are one run with zeros behind them."""
    if len(data) < SHINGLE_BYTES:
        data = np.concatenate([data, np.zeros(SHINGLE_BYTES - len(data), np.uint8)])
    hashes = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()
    return mix(mix(hashes[:-8] + STEP) ^ hashes[8:]) >> np.uint64(64 - BITS)


def sketch_texts(texts: pa.Array) -> pa.ListArray:
    """The kept hashes of each text in ascending order."""
    data, bounds = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    sketches, limit = [], np.uint64((1 << BITS) // SCALE)
    for start, end in zip(bounds, bounds[1:]):
        kept, least = [], []
        for first in range(start, max(end - SHINGLE_BYTES, start) + 1 if end > start else start, STRETCH_BYTES):
            hashes = shingle_hashes(data[first:min(first + STRETCH_BYTES + SHINGLE_BYTES - 1, end)])
            kept.append(hashes[hashes < limit])
            least.append(hashes.min())
        found = np.unique(np.concatenate([np.zeros(0, np.uint64), *kept]))
        sketches.append(found if len(found) or not least else np.array([min(least)]))
    sizes = np.array([0, *map(len, sketches)])
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum(sizes), pa.int32()),
        pa.array(np.concatenate([np.zeros(0, np.uint64), *sketches]).view(np.int64)))


def add_sketches(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fingerprint text columns: ``columns`` maps each to the name of its new ``array<bigint>``.

    The text columns are left out of the result, the others stay.  A fingerprint holds the hashes of
    about one shingle in 32, and at least the smallest one.  That of an empty or null text is empty.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces([batch], next(iter(columns))):
                yield pa.RecordBatch.from_arrays(
                    [piece[name] for name in others] + [sketch_texts(piece[name]) for name in columns],
                    [*others, *columns.values()])

    others = [name for name in docs.columns if name not in columns]
    schema = docs.select(*others).schema
    for name in columns.values():
        schema = schema.add(name, T.ArrayType(T.LongType()))
    return docs.mapInArrow(sketched, schema)


def containment(a: str, b: str) -> Column:
    """How much of the smaller of two texts the other one holds, from 0 to 1, by their fingerprints.

    Two empty fingerprints are alike; an empty one and another are not.
    """
    least = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / F.nullif(least, F.lit(0))
    return F.coalesce(shared, (F.size(a) == F.size(b)).cast("double"))


def merged(a: str, b: str) -> Column:
    """The fingerprint of two texts together, apart from shingles across the place where they meet."""
    both = F.array_sort(F.array_union(a, b))
    kept = F.filter(both, lambda x: x < (1 << BITS) // SCALE)
    return F.when(F.size(kept) > 0, kept).otherwise(F.slice(both, 1, 1))


def hex_digits(sketch: str) -> Column:
    """A fingerprint as text: twelve digits for each hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.lower(F.hex(x)), BITS // 4, "0")), "")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: beside each text that of the next smaller ``doc_id``.

    The last document is followed by the first.  Null texts are empty, null ids come last and rows
    that repeat an id follow each other by text.  The texts move once, into ranges of ids; the first
    document of each range is also sent to the one before it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / parts for i in range(parts)]
    tops = np.unique(np.array(docs.approxQuantile("doc_id", shares, 0.25 / parts), np.int64))

    @F.pandas_udf("array<int>")
    def ranges(doc_id):
        import pandas as pd

        ids = doc_id.fillna(np.iinfo(np.int64).min).to_numpy(np.int64)
        place = np.searchsorted(tops, ids)
        is_top = tops[np.minimum(place, len(tops) - 1)] == ids if len(tops) else np.zeros(len(ids), bool)
        return pd.Series([[at, (at + 1) % len(tops)] if top else [at] for at, top in zip(place.tolist(), is_top)])

    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         F.posexplode(ranges("doc_id")).alias("copy", "range"))
    order = Window.partitionBy("range").orderBy("copy", F.desc_nulls_last("doc_id"), "text")
    following = F.coalesce(F.lead("text").over(order), F.first("text").over(order))
    return placed.withColumn("next_text", following).where("copy = 0").select("doc_id", "text", "next_text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and how it changes when its second half is exchanged.

    The last half of a text's characters, rounded down, gives way to as many from the beginning of
    the next document's text, or to all of that.  ``near_edited`` and ``near_next`` are how much the
    text's fingerprint shares with that of the edited text and of the next document.
    """
    length = F.length("text")
    half = F.shiftright(length, 1)
    texts = with_next_text(docs).withColumn("n_chars", length.cast("bigint")).withColumn(
        "edited", F.concat(F.left("text", length - half), F.left("next_text", half)))
    texts = texts.withColumn("edited_sha256", F.sha2("edited", 256))
    found = add_sketches(texts, {"text": "sketch", "edited": "edited_sketch", "next_text": "next_sketch"})
    return found.select(
        "doc_id", "n_chars", "edited_sha256", hex_digits("sketch").alias("fingerprint"),
        hex_digits("edited_sketch").alias("edited_fingerprint"),
        containment("sketch", "edited_sketch").alias("near_edited"),
        containment("sketch", "next_sketch").alias("near_next"))


def fingerprint_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the stored documents and their edited texts."""
    return fingerprint_edits(documents(spark, data_dir))
