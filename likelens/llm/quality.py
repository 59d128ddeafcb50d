"""Document quality from a linear-chain conditional random field over lines.

Each line is described by its characters and words and by the lines next to it.  The field labels
lines good or bad, neighbours influencing each other, and its marginal probabilities, weighted by
line length, make up the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.llm.arrow_text import pieces, text_bytes, word_hashes
from likelens.llm.corpus import LABELS, documents, held_out, read_corpus
from likelens.llm.language import labelled_sample

#: Training reads at most about so many documents per label, and of long ones so many characters.
SAMPLE_TEXTS, SAMPLE_CHARS = 2_000, 20_000
THRESHOLD = 0.3

_BYTES = np.arange(256)
KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, list(b".,;:?'\"()-")),
    "symbol": np.isin(_BYTES, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
}


@dataclass
class Lines:
    """Features of lines and the document each belongs to, in order."""

    doc: np.ndarray
    length: np.ndarray
    features: np.ndarray
    n_docs: int

    def __post_init__(self):
        self.count = np.bincount(self.doc, minlength=self.n_docs)
        self.first = np.cumsum(self.count) - self.count


def describe_lines(texts: pa.Array) -> Lines:
    """Split texts into lines and describe them; an empty text is one empty line."""
    split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    doc = pc.list_parent_indices(split).to_numpy()
    lines = pc.list_flatten(split)
    data, bounds = text_bytes(lines)
    length = np.diff(bounds)
    share = lambda n, of: n / np.maximum(of, 1)
    columns = [np.minimum(np.log1p(length), 8) / 8]
    for kind in KINDS.values():
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        columns.append(share(sums[bounds[1:]] - sums[bounds[:-1]], length))
    line, words = word_hashes(lines)
    n_words = np.bincount(line, minlength=len(length))
    same = (line[1:] == line[:-1]) & (words[1:] == words[:-1])
    columns.append(share(np.bincount(line[1:][same], minlength=len(length)), n_words))
    columns.append(np.minimum(share(length, n_words), 20) / 20)
    order = np.lexsort((words, line))
    again = (line[order][1:] == line[order][:-1]) & (words[order][1:] == words[order][:-1])
    columns.append(share(np.bincount(line[order][1:][again], minlength=len(length)), n_words))
    own = np.stack(columns, axis=1)
    edge = np.concatenate([[True], doc[1:] != doc[:-1], [True]])[:, None]
    before = np.where(edge[:-1], own, np.concatenate([own[:1], own[:-1]]))
    after = np.where(edge[1:], own, np.concatenate([own[1:], own[-1:]]))
    features = np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)
    return Lines(doc, length, features, len(texts))


def describe_texts(texts: list[str | None]) -> Lines:
    """Describe many texts piece by piece, for the work space exceeds the texts many times."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    parts, before = [], 0
    for piece in pieces(iter([batch])):
        lines = describe_lines(piece["text"])
        parts.append((lines.doc + before, lines.length, lines.features))
        before += len(piece)
    return Lines(*map(np.concatenate, zip(*parts)), before)


@dataclass
class LineField:
    """Weights for a line being good, for the steps between labels, and for the final score."""

    weights: np.ndarray
    steps: np.ndarray  # from label, to label; 1 is good
    slope: float = 1.0
    offset: float = 0.0

    def messages(self, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds for good of each line: its own, with all before it, and from all after it."""
        own = lines.features @ self.weights
        forward, backward = own.copy(), np.zeros(len(own))
        order = np.argsort(-lines.count, kind="stable")
        first, count = lines.first[order], lines.count[order]
        active = np.searchsorted(-count, -np.arange(1, count.max(initial=0)), "left")
        s = self.steps
        for t, n in enumerate(active, 1):  # line t of the n documents that have one
            at = first[:n] + t
            x = forward[at - 1]
            forward[at] += np.logaddexp(x + s[1, 1], s[0, 1]) - np.logaddexp(x + s[1, 0], s[0, 0])
        for t, n in reversed(list(enumerate(active, 1))):
            at = first[:n] + t
            x = own[at] + backward[at]
            backward[at - 1] = np.logaddexp(x + s[1, 1], s[1, 0]) - np.logaddexp(x + s[0, 1], s[0, 0])
        return own, forward, backward

    def goodness(self, lines: Lines) -> np.ndarray:
        """Per document, the share of its length that is in good lines."""
        _, forward, backward = self.messages(lines)
        weight = lines.length + 1.0
        good = np.bincount(lines.doc, sigmoid(forward + backward) * weight, lines.n_docs)
        return good / np.maximum(np.bincount(lines.doc, weight, lines.n_docs), 1)

    def score(self, lines: Lines) -> np.ndarray:
        return sigmoid(self.slope * self.goodness(lines) + self.offset)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def train_field(lines: Lines, label: np.ndarray, weight: np.ndarray, rounds: int = 200) -> LineField:
    """Fit the field to documents whose lines all carry the document's label.

    Maximises the likelihood of the line labels, then fits the final score to the documents.
    ``weight`` says how many documents of the corpus each one stands for.
    """
    field = LineField(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
    truth, share = label[lines.doc], (weight / lines.count)[lines.doc]
    share = share / share.sum()
    follows = np.flatnonzero(lines.doc[1:] == lines.doc[:-1]) + 1
    speed = size = np.zeros(len(field.weights) + 4)
    for step in range(1, rounds + 1):
        own, forward, backward = field.messages(lines)
        slope = lines.features.T @ ((truth - sigmoid(forward + backward)) * share)
        pairs = np.stack([i * forward[follows - 1] + j * (own + backward)[follows] + field.steps[i, j]
                          for i in (0, 1) for j in (0, 1)])
        pairs = np.exp(pairs - pairs.max(axis=0))
        pairs /= pairs.sum(axis=0)
        seen = np.stack([truth[follows] == 0, np.zeros(len(follows)), np.zeros(len(follows)),
                         truth[follows] == 1])
        slope = np.concatenate([slope, (seen - pairs) @ share[follows]])
        slope -= 1e-3 * np.concatenate([field.weights, field.steps.ravel()])
        speed = speed + 0.1 * (slope - speed)
        size = size + 0.01 * (slope**2 - size)
        move = 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        field.weights = field.weights + move[:-4]
        field.steps = field.steps + move[-4:].reshape(2, 2)
    x = np.stack([field.goodness(lines), np.ones(lines.n_docs)], axis=1)
    final, weight = np.zeros(2), weight / weight.sum()
    for _ in range(30):  # Newton steps of a logistic regression with a little shrinkage
        p = sigmoid(x @ final)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        final = final + np.linalg.solve(curve, x.T @ (weight * (label - p)) - 1e-4 * final)
    field.slope, field.offset = map(float, final)
    return field


def training_text() -> Column:
    """The text, or a stretch of whole lines from anywhere in it if it is long."""
    length = F.char_length("text")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(length - SAMPLE_CHARS, F.lit(1)).cast("long")).cast("int") + 1
    stretch = F.regexp_replace(F.substr("text", start, F.lit(SAMPLE_CHARS)), r"^[^\n]*\n|\n[^\n]*$", "")
    return F.when(length > SAMPLE_CHARS, stretch).otherwise(F.col("text"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> LineField | None:
    """Learn quality from ``labels.quality``; ``None`` without documents of both labels.

    The sample is drawn by ids and labels alone, so only the texts chosen are moved.
    """
    known = docs.select("doc_id").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    counts = dict(known.groupBy("quality").count().collect())
    if len(counts) < 2:
        return None
    chosen = labelled_sample(known, "quality", SAMPLE_TEXTS).distinct()
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", training_text().alias("text")).collect()
    rows.sort(key=lambda row: (row.doc_id, row.text or ""))
    label = np.array([row.quality for row in rows], float)
    stands_for = np.where(label == 1, max(1, counts[1] / SAMPLE_TEXTS), max(1, counts[0] / SAMPLE_TEXTS))
    return train_field(describe_texts([row.text for row in rows]), label, stands_for)


def score_batches(batches: Iterator[pa.RecordBatch], field: LineField) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(field.score(describe_lines(batch["text"])))], ["doc_id", "score"])


def score_quality(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Quality of every whole text from 0 to 1: ``doc_id, score``, one row per input row.

    A null text counts as empty, which is scored like any other.  Without a field all get 1, so
    that nothing is rejected unlearned.
    """
    if field is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: score_batches(batches, field), "doc_id bigint, score double")


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from four fifths of the stored documents and score all."""
    docs = documents(spark, data_dir)
    field = fit_quality(docs.where(~held_out(F.col("doc_id"))),
                        read_corpus(spark, data_dir, "labels", LABELS))
    return score_quality(docs, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
