"""Document quality from text statistics.

Random Fourier features approximate a Gaussian kernel over a document's
statistics. Each partition of the labelled rows sums its part of the normal
equations, ridge regression solves their total, and isotonic regression turns
the raw scores into probabilities.

What reaches the driver has a fixed size: one matrix per partition, of at most
``FIT_PARTITIONS``, and counts of ``SCORE_BINS`` score bins.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import map_texts

FIT_PARTITIONS = 32
SCORE_BINS = 2048
STATISTICS = (
    "log_chars", "log_words", "word_length", "distinct_words", "top_word", "repeated_neighbours", "short_words",
    "upper", "digits", "spaces", "line_ends", "sentence_ends", "exclamations", "bars_and_marks", "other_symbols",
    "non_ascii", "log_lines", "distinct_lines", "symbol_words", "longest_word", "upper_words",
)
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "spaces": b" \t", "line_ends": b"\n\r",
    "sentence_ends": b".?", "exclamations": b"!", "bars_and_marks": b"|*#%&=_~^<>{}[]\\@$", "other_symbols": b"+-/,:;()'\"`",
}
DDL = "doc_id bigint, statistics array<double>"


def text_statistics(text: str) -> list[float]:
    """One number per name in STATISTICS; all finite, also for an empty text."""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, int(raw.sum()))
    share = {name: raw[list(chars)].sum() / size for name, chars in CLASSES.items()}
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    seen = Counter(words)
    return [float(x) for x in (
        np.log1p(len(text)), np.log1p(len(words)), len(text) / n if words else 0.0, len(seen) / n,
        max(seen.values(), default=0) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(len(w) <= 3 for w in words) / n, share["upper"], share["digits"], share["spaces"], share["line_ends"],
        share["sentence_ends"], share["exclamations"], share["bars_and_marks"], share["other_symbols"],
        raw[128:].sum() / size, np.log1p(len(lines)), len(set(lines)) / len(lines),
        sum(n for w, n in seen.items() if not w[0].isalnum()) / n,
        np.log1p(max(map(len, seen), default=0)), sum(n for w, n in seen.items() if w.isupper() and len(w) > 1) / n,
    )]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.hstack([np.ones((len(x), 1)), x / 8, waves])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), self.edges, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            total = a[1] + b[1]
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrices(batches):
    for batch in batches:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        yield values, batch.column(1).to_numpy(zero_copy_only=False).astype(float)


def fit_quality(
    labelled: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7
) -> QualityModel | None:
    """Fits on rows of ``statistics``, ``good`` (0 or 1) and ``calibrate``: rows
    where that is true set the isotonic step, all others the ridge weights.
    Returns None when there is nothing to fit."""
    size = len(STATISTICS)
    data = labelled.select("statistics", "good", "calibrate").repartition(FIT_PARTITIONS).checkpoint()
    fit, held = data.where("NOT calibrate"), data.where("calibrate")
    moments = fit.agg(
        F.count("*").alias("n"),
        *(F.avg(F.col("statistics")[i]).alias(f"m{i}") for i in range(size)),
        *(F.stddev_pop(F.col("statistics")[i]).alias(f"s{i}") for i in range(size)),
    ).first()
    if not moments["n"]:
        return None
    random = np.random.default_rng(seed)
    base = QualityModel(
        np.array([moments[f"m{i}"] for i in range(size)]), np.array([moments[f"s{i}"] + 1e-6 for i in range(size)]),
        random.normal(size=(size, waves)) / width, random.uniform(0, 2 * np.pi, waves), np.zeros(0), np.zeros(0), np.zeros(0),
    )

    def sums(batches):
        total = None
        for statistics, good in _matrices(batches):
            x = base.features(statistics)
            part = np.hstack([x.T @ x, (x.T @ good)[:, None]])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = [np.frombuffer(r["total"]) for r in fit.mapInArrow(sums, "total binary").toLocalIterator()]
    equations = np.sum(parts, axis=0).reshape(1 + size + waves, -1)
    left, right = equations[:, :-1], equations[:, -1]
    weights = np.linalg.solve(left + ridge * moments["n"] * np.eye(len(left)) / len(left), right)
    scorer = QualityModel(base.mean, base.scale, base.directions, base.phases, weights, np.zeros(0), np.zeros(0))

    def bins(batches):
        for statistics, good in _matrices(batches):
            place = np.clip((scorer.raw_scores(statistics) + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(good)], ["bin", "good"])

    counted = held.mapInArrow(bins, "bin int, good double").groupBy("bin").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    rows = sorted((r["bin"], r["n"], r["good"]) for r in counted.toLocalIterator())
    if not rows:
        rows = [(SCORE_BINS // 4, 1, 0.0), (SCORE_BINS // 4 * 3, 1, 1.0)]
    place, n, good = map(np.array, zip(*rows))
    edges = (place + 0.5) / SCORE_BINS * 2 - 0.5
    return QualityModel(
        base.mean, base.scale, base.directions, base.phases, weights, edges, np.clip(isotonic(good / n, n), 0, 1)
    )


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    return map_texts(docs, lambda: lambda key, text: [(key, text_statistics(text))], DDL, id_col, text_col)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out_third: int = 1
) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher
    is better) and ``predicted`` (1 from a score of 0.5).

    ``labels`` has ``doc_id`` and ``quality``. Documents fall into thirds by the
    checksum of their id. The labels of one third are never used, so accuracy can
    be measured there. Of the other labels a quarter calibrates and the rest fits
    the weights. A null text is scored as an empty one. Without any usable label every score is 0.5. A null id is held
    out."""
    statistics = document_statistics(docs, id_col, text_col).checkpoint()
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3, F.lit(held_out_third))
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("good"))
    labelled = (
        statistics.join(known, "doc_id").where(third != held_out_third)
        .select("statistics", F.col("good").cast("double").alias("good"), (F.xxhash64("doc_id") % 4 == 0).alias("calibrate"))
    )
    model = fit_quality(labelled)

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                scores = model.scores(values) if model else np.full(len(values), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id bigint, score double").select(
        "doc_id", (third == held_out_third).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose predicted quality is 0. Documents
    without an id stay; all columns stay."""
    scores = score_quality(docs, labels, id_col, text_col)
    low = scores.where("predicted = 0").select(F.col("doc_id").alias(id_col))
    return docs.join(low, id_col, "left_anti")
