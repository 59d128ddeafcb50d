"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters two to four bytes wide slide over each window,
the strongest response of each filter is kept, and a softmax over these names the language.  The
network is trained in numpy on a bounded sample of labelled texts and applied inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.llm.arrow_text import pieces, text_bytes
from likelens.llm.corpus import documents, held_out

WINDOW = 256
WIDTHS, FILTERS, DEPTH = (2, 3, 4), 12, 6
UNKNOWN = "und"
BLANK = 32
#: Training reads at most about so many texts per language, and so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 1_500, 2_000


@dataclass
class ByteNetwork:
    """The trained weights; a filter narrower than the widest has zeros at its end."""

    languages: list[str]
    codes: np.ndarray  # byte to vector
    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        codes, width = self.codes[windows], max(WIDTHS)
        places = windows.shape[1] - width + 1
        return np.concatenate([codes[:, k:k + places] for k in range(width)], axis=2)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window of bytes."""
        found = []
        for start in range(0, len(windows), 256):
            patches = self.patches(windows[start:start + 256])
            responses = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(
                *patches.shape[:2], -1).max(axis=1)
            found.append(softmax(np.maximum(responses + self.shift, 0) @ self.weights + self.bias))
        return np.concatenate(found)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_network(texts: list[bytes], labels: list[str], steps: int = 600, batch: int = 96,
                  seed: int = 11) -> ByteNetwork:
    """Fit a network to labelled texts with Adam, on windows drawn evenly from all languages."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [[i for i, x in enumerate(labels) if x == name] for name in languages]
    width, n = max(WIDTHS), FILTERS * len(WIDTHS)
    mask = np.concatenate([np.repeat(np.arange(width) < w, DEPTH)[:, None] * np.ones(FILTERS)
                           for w in WIDTHS], axis=1).astype(np.float32)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    net = ByteNetwork(languages, draw(256, DEPTH) * 8, draw(width * DEPTH, n) * mask,
                      np.zeros(n, np.float32), draw(n, len(languages)),
                      np.zeros(len(languages), np.float32))
    names = ("codes", "filters", "shift", "weights", "bias")
    speed = {name: np.zeros_like(getattr(net, name)) for name in names}
    size = {name: np.zeros_like(getattr(net, name)) for name in names}
    rows = np.arange(batch)[:, None]
    for step in range(1, steps + 1):
        target = rng.integers(len(languages), size=batch)
        windows = np.full((batch, WINDOW), BLANK, np.uint8)
        for row, language in enumerate(target):
            text = texts[rng.choice(by_language[language])]
            length = int(rng.integers(12, WINDOW + 1)) if rng.random() < 0.3 else WINDOW
            start = int(rng.integers(max(1, len(text) - length + 1)))
            part = np.frombuffer(text[start:start + length], np.uint8)
            windows[row, :len(part)] = part
        patches = net.patches(windows)
        responses = patches @ net.filters
        at = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + net.shift
        active = np.maximum(pooled, 0)
        error = softmax(active @ net.weights + net.bias)
        error[rows[:, 0], target] -= 1
        error /= batch
        back = (error @ net.weights.T) * (pooled > 0)
        best = patches[rows, at]  # batch, filter, patch: only the strongest place learns
        codes = np.zeros_like(net.codes)
        spread = (back[:, :, None] * net.filters.T).reshape(batch, n, width, DEPTH)
        np.add.at(codes, windows[rows[:, :, None], at[:, :, None] + np.arange(width)], spread)
        slopes = {"codes": codes, "filters": np.einsum("bf,bfp->pf", back, best) * mask,
                  "shift": back.sum(axis=0), "weights": active.T @ error, "bias": error.sum(axis=0)}
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for name, slope in slopes.items():
            speed[name] += 0.1 * (slope - speed[name])
            size[name] += 0.01 * (slope**2 - size[name])
            move = speed[name] / (1 - 0.9**step) / (np.sqrt(size[name] / (1 - 0.99**step)) + 1e-8)
            setattr(net, name, (getattr(net, name) - rate * move).astype(np.float32))
    return net


def labelled_sample(docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows for each value of a column, chosen by a hash of ``doc_id``."""
    rates = {str(name): per_label / n for name, n in docs.groupBy(label).count().collect()}
    if not rates:
        return docs
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col(label).cast("string")]
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < rate * (1 << 30))


def fit_languages(docs: DataFrame) -> ByteNetwork | None:
    """Learn the languages of labelled documents; ``None`` if there are none."""
    length = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(1))
    start = F.pmod(F.xxhash64("doc_id"), length.cast("long")).cast("int") + 1
    labelled = docs.where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    rows = labelled_sample(labelled, "lang", SAMPLE_TEXTS).select(
        "doc_id", "lang", F.substr("text", start, F.lit(SAMPLE_CHARS)).alias("text")).collect()
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return train_network([row.text.encode() for row in rows], [row.lang for row in rows]) if rows else None


def has_letters(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def name_languages(batches: Iterator[pa.RecordBatch], net: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        data, bounds = text_bytes(batch["text"])
        per_text = np.maximum(-(-np.diff(bounds) // WINDOW), 1)
        row = np.repeat(np.arange(len(batch)), per_text)
        first = np.cumsum(per_text) - per_text
        at = (bounds[row] + (np.arange(len(row)) - first[row]) * WINDOW)[:, None] + np.arange(WINDOW)
        inside = at < bounds[row + 1][:, None]
        windows = np.where(inside, np.append(data, np.uint8(BLANK))[np.where(inside, at, len(data))],
                           np.uint8(BLANK))
        weight = inside.sum(axis=1)[:, None] + 1e-9
        total = np.add.reduceat(net.probabilities(windows) * weight, first)
        total /= total.sum(axis=1, keepdims=True)
        named = pa.array(np.array(net.languages, object)[total.argmax(axis=1)], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["letters"], named, pa.array(total.max(axis=1).astype(float))],
            ["doc_id", "letters", "lang_pred", "score"])


def identify_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score``, one row per input row.

    ``score`` is the mean probability over the text's windows.  A text that is null or has no
    letters is ``und`` with score 0, and so is every text if there is no network.
    """
    texts = docs.select("doc_id", "text", has_letters(F.col("text")).alias("letters"))
    if net is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    named = texts.mapInArrow(lambda batches: name_languages(batches, net),
                             "doc_id bigint, letters boolean, lang_pred string, score double")
    return named.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN)
                        .alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from four fifths of the stored documents and name the language of all."""
    docs = documents(spark, data_dir)
    net = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
