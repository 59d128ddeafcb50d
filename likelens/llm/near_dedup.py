"""Near-duplicate documents by DartMinHash signatures and a banded join.

Picture each shingle as a strip without end, at which darts fall at random moments and places, the
same for every document that has the shingle.  A document owns as much of the strip as the shingle
weighs in it, and only the darts there count.  Each dart belongs to one of the signature's
coordinates, and the earliest one per coordinate is kept.  Two documents agree in a coordinate with a
probability equal to their weighted Jaccard similarity.  Only the first darts
matter, about ``k log k`` for ``k`` coordinates however long the document, so long texts cost hardly
more than short ones.

Documents that agree on a whole band of coordinates form a bucket and are compared exactly: first
each with one of them, so a group of thousands of copies costs one comparison each rather than one
per pair, then those of a bucket that are still unlinked, as far as their rare shingles allow them to
be alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likelens.llm.arrow_text import STEP, mix, pieces, shingle_sets
from likelens.llm.corpus import documents, materialize, small
from likelens.operators.graph import connected_components

SIMILARITY = 0.8
#: Two texts that are 0.8 alike miss each other in all bands once in 10,000 times.
BANDS, ROWS = 30, 6


def strip_pieces(row: np.ndarray, item: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut each item's strip at 1, 2, 4, 8 ... as far as its weight reaches.

    Returns for each piece its row, an item number of its own, where it begins, its width and where the
    weight ends.  The darts of a piece don't depend on the weight.
    """
    n_pieces = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    each = np.repeat(np.arange(len(row)), n_pieces)
    nth = np.arange(len(each)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
    low = np.where(nth == 0, 0, 2.0 ** (nth - 1))
    own = np.where(nth == 0, item[each], mix(item[each] + nth.astype(np.uint64)))
    return row[each], own, low, np.where(nth == 0, 1, low), weight[each]


def dart_signatures(row: np.ndarray, item: np.ndarray, weight: np.ndarray, n_rows: int,
                    k: int) -> np.ndarray:
    """Earliest dart per coordinate: an ``n_rows`` by ``k`` array of dart ids, 0 for empty rows.

    ``row, item, weight`` list the weighted items of each row, each item once.
    """
    row, item, low, width, end = strip_pieces(row, item, weight)
    best_time = np.full(n_rows * k, np.inf)
    best = np.zeros(n_rows * k, np.uint64)
    total = np.bincount(row, weights=np.minimum(end - low, width), minlength=n_rows)
    # Up to this moment a row is hit about k * (log k + 3) times: few coordinates stay empty.
    until = np.divide(k * (np.log(k) + 3), total, out=np.zeros(n_rows), where=total > 0)
    seen = np.zeros(n_rows)
    waiting = total > 0
    while waiting.any():
        on = waiting[row]
        at, dart, piece = row[on], mix(item[on] + STEP), np.flatnonzero(on)
        time = np.zeros(len(at))
        while len(at):
            dart = mix(dart + STEP)
            time += -np.log((dart >> np.uint64(11)) * 2.0**-53 + 2.0**-54) / width[piece]
            early = time < until[at]
            at, dart, piece, time = at[early], dart[early], piece[early], time[early]
            where = (mix(dart ^ STEP) >> np.uint64(11)) * 2.0**-53
            fresh = (time >= seen[at]) & (low[piece] + where * width[piece] < end[piece])
            place = at[fresh] * k + (mix(dart[fresh]) % np.uint64(k)).astype(np.int64)
            when, which = time[fresh], dart[fresh]
            order = np.argsort(-when, kind="stable")  # the earliest is written last
            place, when, which = place[order], when[order], which[order]
            better = when < best_time[place]
            place, when, which = place[better], when[better], which[better]
            best_time[place] = when
            best[place] = which
        seen = np.where(waiting, until, seen)
        waiting &= np.isinf(best_time.reshape(n_rows, k)).any(axis=1)
        until = np.where(waiting, until * 2, until)
    return best.reshape(n_rows, k)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of a signature, different for equal values in different bands."""
    bands = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(ROWS):
        keys = mix(keys * STEP + bands[:, :, i])
    return keys


def _signed(batches: Iterator[pa.RecordBatch], counted: bool) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        row, item, count = shingle_sets(batch["text"])
        weight = count.astype(float) if counted else np.ones(len(row))
        keys = band_keys(dart_signatures(row, item, weight, len(batch), BANDS * ROWS))
        content = np.zeros(len(batch), np.uint64)
        np.add.at(content, row, mix(item * (weight.astype(np.uint64) | np.uint64(1 << 40))))
        content = mix(content + np.bincount(row, minlength=len(batch)).astype(np.uint64))
        bands = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * BANDS,
                                         keys.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(content.view(np.int64)), bands],
            ["doc_id", "content", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], counted: bool) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        row, item, count = shingle_sets(batch["text"])
        if counted:  # the nth occurrence of a shingle is an element of its own
            each = np.repeat(np.arange(len(row)), count)
            nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            row, item = row[each], mix(item[each] + nth.astype(np.uint64))
        ends = np.cumsum(np.bincount(row, minlength=len(batch)))
        sets = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                        item.view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])


def compare(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are alike enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return (pairs.join(one, "a").join(other, "b")
            .where(common >= similarity * union).select("a", "b"))


def rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest few shingles of each set: ``doc_id, shingle, room, need``.

    Sets that are alike enough have one in common among the rarest few of each, so documents that
    share no more than a widespread passage don't meet.  Two such sets have at least the sum of
    their ``need`` in common.  ``room`` is how much of a set comes from the shingle on, less its own
    ``need``: at the rarest shingle that both have, the room of each covers the need of the other.
    """
    size, slack = F.size("shingles"), 1e-6  # for rounding
    rows = sets.select("doc_id", size.alias("size"), F.explode("shingles").alias("shingle"))
    rows = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    rarest = Window.partitionBy("doc_id").orderBy("n", "shingle")
    few = F.col("size") - F.ceil(F.col("size") * similarity - slack) + 1
    need = F.col("size") * (similarity / (1 + similarity))
    return (rows.withColumn("place", F.row_number().over(rarest))
            .where((F.col("place") <= few) & (F.col("n") > 1))
            .select("doc_id", "shingle", (F.col("size") - F.col("place") + 1 - need + slack).alias("room"),
                    need.alias("need")))


def one_per_class(rare: DataFrame) -> DataFrame:
    """A member of each class for each of its rare shingles, drawn anew for each shingle."""
    draw = F.min(F.struct(F.xxhash64("doc_id", "shingle"), "doc_id", "room", "need")).alias("drawn")
    return rare.groupBy("shingle", "class").agg(draw).select(
        "shingle", "class", "drawn.doc_id", "drawn.room", "drawn.need")


def pairs_between_classes(rare: DataFrame) -> DataFrame:
    """All pairs ``a, b`` from different classes that may be alike by their rare shingles.

    ``rare`` has ``shingle, class, doc_id, room, need``.  Classes are matched before their members,
    so the members of a large class don't meet each other.
    """
    one = rare.toDF("shingle", "class", "a", "a_room", "a_need")
    other = rare.toDF("shingle", "other_class", "b", "b_room", "b_need")
    fit = "a_room >= b_need and b_room >= a_need"
    classes = rare.groupBy("shingle", "class").agg(F.max("room").alias("room"), F.min("need").alias("need"))
    meeting = (classes.toDF("shingle", "class", "a_room", "a_need")
               .join(classes.toDF("shingle", "other_class", "b_room", "b_need"), "shingle")
               .where("class < other_class").where(fit).drop("a_room", "a_need"))
    return (meeting.join(one, ["shingle", "class"]).where(fit).drop("b_room", "b_need")
            .join(other, ["shingle", "other_class"]).where(fit).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY,
                    counted: bool = False) -> DataFrame:
    """Classes of near-duplicate documents: ``doc_id, class_id, class_size, kept``, a row for each.

    Documents are linked if the Jaccard similarity of their runs of five words (case and white
    space aside) is at least ``similarity``; linked documents form a class, named after its smallest
    ``doc_id``, which is the one kept.  With ``counted`` a shingle weighs as often as it occurs, so
    a line repeated many times counts as more than one.  Texts without words, null ones too, are
    one class.  Rows with a null ``doc_id`` belong to none and are left out; rows that repeat an id
    are kept or dropped alike.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    signed = materialize(texts.mapInArrow(
        lambda batches: _signed(batches, counted),
        "doc_id bigint, content bigint, bands array<bigint>"), "near-signatures")
    # Documents with the same shingles stand as one from here on.
    same = signed.groupBy("content").agg(F.min("doc_id").alias("node"))
    nodes = (signed.join(same.withColumnRenamed("node", "doc_id"), ["doc_id", "content"])
             .select(F.col("doc_id").alias("node"), F.explode("bands").alias("band")).distinct())
    shared = nodes.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("lead"))
    members = materialize(nodes.join(shared.where("n > 1").drop("n"), "band"), "near-buckets")
    involved = small(materialize(
        members.select(F.col("node").alias("doc_id")).distinct(), "near-involved"))
    sets = materialize(
        texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
            lambda batches: _sets(batches, counted), "doc_id bigint, shingles array<bigint>"),
        "near-sets")
    pairs = members.where("node != lead").select(
        F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(compare(pairs, sets, similarity), "near-links")
    classes = connected_components(links.toDF("src", "dst"))

    named = members.join(classes, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("class"))
    split = named.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    apart = named.join(split.where("low != high"), "band").select(
        F.col("node").alias("doc_id")).distinct()
    rare = materialize(rare_shingles(sets.join(apart, "doc_id"), similarity), "near-rare")
    # Drawn members join most classes that belong together; what is still apart is compared in full.
    for choose in (one_per_class, lambda members: members):
        members = rare.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "shingle", F.coalesce("component", "doc_id").alias("class"), "doc_id", "room", "need")
        pairs = pairs_between_classes(materialize(choose(members), "near-members"))
        links = links.unionByName(compare(materialize(pairs, "near-pairs"), sets, similarity))
        classes = connected_components(links.toDF("src", "dst"))

    named = signed.select("doc_id", "content").join(same, "content").join(classes, "node", "left")
    named = named.select("doc_id", F.coalesce("component", "node").alias("class_id"))
    sizes = named.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return named.join(sizes, "class_id").select(
        "doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the stored documents."""
    return near_duplicates(documents(spark, data_dir))
