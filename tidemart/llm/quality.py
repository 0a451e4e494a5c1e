"""Document quality by histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.rows import ROW, identified, python_ready, stored

FEATURES = ["log_bytes", "log_words", "word_length", "distinct_words", "top_word", "repeated_next", "distinct_pairs",
            "log_lines", "line_length", "longest_line", "distinct_lines", "upper", "lower", "digit", "space", "non_ascii",
            "stops", "commas", "bars", "marks", "quotes", "other_signs", "short_words", "long_words", "capital_words",
            "sign_words"]


def statistics(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one text, all finite; a null text counts as empty."""
    data = (text or "").encode()
    size = max(len(data), 1)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256) if data else np.zeros(256, np.int64)
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    pairs = len(set(zip(words, words[1:])))
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    of = lambda chars: int(seen[list(chars)].sum()) / size
    starts = np.fromiter((w[0] for w in words), np.uint8, len(words))
    ends = np.fromiter((w[-1] for w in words), np.uint8, len(words))
    signs = (ends > 32) & (ends < 48) & (ends != 44) & (ends != 46)
    return [np.log1p(len(data)), np.log1p(len(words)), lengths.sum() / n, len(counts) / n, max(counts.values(), default=0) / n,
            repeated / n, pairs / n, np.log(len(lines)), np.log1p(len(data) / len(lines)), np.log1p(max(map(len, lines))),
            len(set(lines)) / len(lines), int(seen[65:91].sum()) / size, int(seen[97:123].sum()) / size,
            int(seen[48:58].sum()) / size, of(b" \n\t\r"), int(seen[128:].sum()) / size, of(b"."), of(b","), of(b"|"), of(b"!?"),
            of(b"'\""), of(b"#$%&*+-/<=>@\\^_`{}~"), int((lengths <= 2).sum()) / n, int((lengths >= 12).sum()) / n,
            int(((starts >= 65) & (starts < 91)).sum()) / n, int(signs.sum()) / n]


@dataclass
class Trees:
    """Boosted trees of one depth as arrays: row t, column k holds node k of tree t, children at 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows go down a tree together."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            while node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
                smoothing: float = 5.0) -> Trees:
    """Fit log-loss boosting on binned features.

    Every level sums gradients and curvatures per node, feature and bin, and splits each node
    where the gain is largest. Ties go to the first feature and bin. Without both labels the
    result is their constant rate.
    """
    count = len(y)
    rate_of_1 = (float(y.sum()) + 0.5) / (count + 1)
    base, inner, leaves = float(np.log(rate_of_1 / (1 - rate_of_1))), 2 ** depth - 1, 2 ** depth
    if not 0 < y.sum() < count:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
    feature, limit, value = np.zeros((trees, inner), np.int64), np.zeros((trees, inner)), np.zeros((trees, leaves))
    total = np.full(count, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = y - p, p * (1 - p)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            width, first = 2 ** level, 2 ** level - 1
            own = node - first
            sums = np.stack([[np.bincount(own * bins + b, w, width * bins).reshape(width, bins) for b in binned]
                             for w in (gradient, curve)])
            left = sums.cumsum(axis=3)[..., :-1]
            whole = sums.sum(axis=3, keepdims=True)
            right = whole - left
            gain = left[0] ** 2 / (left[1] + smoothing) + right[0] ** 2 / (right[1] + smoothing)
            gain = gain.transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(axis=1)
            chosen, at = best // (bins - 1), best % (bins - 1)
            limits = np.array([edges[f][b] if b < len(edges[f]) else np.inf for f, b in zip(chosen, at)])
            feature[t, first:first + width], limit[t, first:first + width] = chosen, limits
            node = 2 * node + 1 + (binned[chosen[own], np.arange(count)] > at[own])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, curve, leaves) + smoothing)
        total += value[t][leaf]
    return Trees(base, feature, limit, value)


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``ROW``, the id and ``features`` (floats in the order of ``FEATURES``) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics(t.as_py()) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(values, pa.list_(pa.float32()))],
                                             names=[*ROW, id_column, "features"])

    source = python_ready(identified(docs, id_column, text_column))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"{ROW[0]} long, {ROW[1]} long, `{id_column}` {kind}, features array<float>")


def labelled_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                       max_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that ``fit_quality`` would choose to learn from, found by their ids alone."""
    known = labels.where(F.col(label_column).isNotNull()).select(id_column).distinct()
    chosen = docs.select(id_column).join(known, id_column, "left_semi").distinct().orderBy(F.xxhash64(id_column), id_column).limit(max_rows)
    return docs.join(F.broadcast(stored(chosen, "labelled-ids")), id_column, "left_semi").select(docs.columns)  # at most max_rows ids


def fit_quality(features: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                may_learn: Column | None = None, max_rows: int = 20_000) -> Trees:
    """Train on at most ``max_rows`` labelled documents, those with the smallest hashes of their ids.

    Null labels are ignored. Of several labels of one id the smallest holds, so a document that
    anyone rejected counts as rejected. ``may_learn`` holds documents out of the training.
    """
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
             .groupBy(id_column).agg(F.min(label_column).alias("label_")))
    rows = features if may_learn is None else features.where(may_learn)
    sample = (rows.join(known, id_column).select("features", "label_", F.xxhash64(id_column).alias("hash_"), *ROW)
              .orderBy("hash_", *ROW).limit(max_rows).toPandas())
    if sample.empty:
        return train_trees(np.zeros((0, len(FEATURES))), np.zeros(0))
    return train_trees(np.stack(sample["features"].to_numpy()).astype(np.float64), sample["label_"].to_numpy(np.float64))


def score_quality(features: DataFrame, trees: Trees, id_column: str = "doc_id") -> DataFrame:
    """``ROW``, the id and ``score``, the probability of a good document, for every row of ``features``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(trees.scores(x))], names=[*ROW, id_column, "score"])

    kind = features.schema[id_column].dataType.simpleString()
    return features.select(*ROW, id_column, "features").mapInArrow(
        run, f"{ROW[0]} long, {ROW[1]} long, `{id_column}` {kind}, score double")


def good_documents(docs: DataFrame, trees: Trees, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, unchanged; they are sorted out where they are read."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column(place)], np.float32).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(trees.scores(x.astype(np.float64)) >= least))

    return python_ready(docs).mapInArrow(run, docs.schema)


def classify_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     label_column: str = "quality", may_learn: Column | None = None, max_rows: int = 20_000) -> DataFrame:
    """Learn from ``labels`` and score every document: ``ROW``, the id and ``score`` (0 to 1).

    Each text is read once. Null and empty texts get a score like any other; an empty table
    gives an empty result; other columns are ignored. See ``fit_quality`` for odd labels.
    """
    features = stored(document_statistics(docs, id_column, text_column), "quality-features")
    return score_quality(features, fit_quality(features, labels, id_column, label_column, may_learn, max_rows), id_column)
