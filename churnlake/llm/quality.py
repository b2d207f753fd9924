"""Text quality by a convolutional network over bytes.

Learned filters slide over the bytes of a text. A text is covered by overlapping
chunks; each keeps the strongest response of every filter. The mean and the maximum
of these over all chunks are combined into one probability, so a text of any length
is read whole and in bounded memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers that stand for a byte, bytes that a filter sees, number of filters.
CODE, WIDTH, FILTERS = 8, 6, 32
#: A chunk is two steps long, so each overlaps the next by half.
STEP = 128
#: Steps whose responses are computed together.
BLOCK = 64


@dataclass
class QualityModel:
    """Codes of the 256 bytes (0 stands for none), filters, and the weights of means and maxima."""

    codes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    constant: float

    def responses(self, raw: np.ndarray, steps: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in each step of the laid-out texts, and where it was if asked for."""
        strongest, where = [], []
        across = (np.cumsum(steps)[:, None] * STEP - np.arange(WIDTH - 1, 0, -1)).reshape(-1)  # would see the next text
        raw = np.concatenate([raw, np.zeros(WIDTH - 1, np.uint8)])
        for at in range(0, len(raw) - WIDTH + 1, BLOCK * STEP):
            codes = self.codes[raw[at : at + BLOCK * STEP + WIDTH - 1]]
            seen = np.lib.stride_tricks.sliding_window_view(codes.reshape(-1), CODE * WIDTH)[::CODE]
            out = np.ascontiguousarray(seen) @ self.filters
            out[across[slice(*np.searchsorted(across, (at, at + len(out))))] - at] = -np.inf
            out = out.reshape(-1, STEP, FILTERS)
            if places:
                best = out.argmax(axis=1)
                where.append(best + (at + np.arange(len(out)) * STEP)[:, None])
                strongest.append(np.take_along_axis(out, best[:, None], axis=1)[:, 0])
            else:
                strongest.append(out.max(axis=1))
        return np.concatenate(strongest) + self.bias, np.concatenate(where) if places else None

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        raw, steps = laid_out(texts)
        step, _ = self.responses(raw, steps)
        chunk, first = chunks(step, steps)
        features = np.maximum(chunk, 0)
        number = np.diff(np.append(first, len(features)))[:, None]
        both = np.hstack([np.add.reduceat(features, first) / number, np.maximum.reduceat(features, first)])
        return 1 / (1 + np.exp(-(both.astype(np.float64) @ self.weights + self.constant)))


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each filled up to whole steps with room for the last filter, and their steps."""
    steps = np.array([(len(t) + WIDTH - 1) // STEP + 1 for t in texts])
    return np.frombuffer(b"".join(t.ljust(n * STEP, b"\0") for t, n in zip(texts, steps)), np.uint8), steps


def chunks(step: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maxima of each two neighbouring steps of a text (or its only one), and the first chunk of each text."""
    ends = np.cumsum(steps)
    lone = np.zeros(len(step), bool)
    lone[ends - 1] = True  # a text's last step starts a chunk only if it is the only one
    after = np.where(lone, np.arange(len(step)), np.minimum(np.arange(len(step)) + 1, len(step) - 1))
    keep = ~lone
    keep[ends[steps == 1] - 1] = True
    return np.maximum(step, step[after])[keep], np.cumsum(np.maximum(steps - 1, 1)) - np.maximum(steps - 1, 1)


def fit(
    texts: list[bytes], good: np.ndarray, weight: np.ndarray, least_steps: int = 400, batch: int = 32, seen: int = 2048, rate: float = 4e-3
) -> QualityModel:
    """Train by gradient steps on batches of labelled texts, 12 epochs or more.

    Each epoch sees up to ``seen`` bytes from another place of every text.
    """
    rnd = np.random.default_rng(0)
    model = QualityModel(
        rnd.normal(0, 1, (256, CODE)).astype(np.float32),
        rnd.normal(0, (CODE * WIDTH) ** -0.5, (CODE * WIDTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rnd.normal(0, 0.1, 2 * FILTERS),
        float(np.log((weight @ good + 1e-3) / (weight @ (1 - good) + 1e-3))),
    )
    model.codes[0] = 0
    names = ("codes", "filters", "bias", "weights", "constant")
    means, squares = ({n: np.zeros_like(getattr(model, n), np.float64) for n in names} for _ in range(2))
    batches = -(-len(texts) // batch)
    epochs = max(12, -(-least_steps // batches))
    order, steps_done = np.arange(len(texts)), 0
    for _ in range(epochs):
        rnd.shuffle(order)
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            starts = [int(rnd.integers(0, max(1, len(texts[i]) - seen + 1))) for i in part]
            grads = gradients(model, [texts[i][s : s + seen] for i, s in zip(part, starts)], good[part], weight[part])
            steps_done += 1
            speed = rate * (1 - steps_done / (epochs * batches + 1))
            for name, g in zip(names, grads):  # Adam
                means[name] += 0.1 * (g - means[name])
                squares[name] += 0.01 * (g * g - squares[name])
                m, s = means[name] / (1 - 0.9**steps_done), squares[name] / (1 - 0.99**steps_done)
                old = getattr(model, name)
                setattr(model, name, old - (speed * m / (np.sqrt(s) + 1e-8)).astype(np.asarray(old).dtype))
    return model


def gradients(model: QualityModel, texts: list[bytes], good: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """The gradient of the weighted log loss for each part of the model."""
    raw, steps = laid_out(texts)
    step, where = model.responses(raw, steps, places=True)
    ends = np.cumsum(steps)
    spans = [(e - n, max(e - 1, e - n + 1)) for e, n in zip(ends, steps)]
    d_step = np.zeros_like(step)
    d_weights, d_constant = np.zeros(2 * FILTERS), 0.0
    columns = np.arange(FILTERS)
    for (a, b), end, y, w in zip(spans, ends, good, weight):
        second = np.minimum(np.arange(a, b) + 1, end - 1)[:, None]
        first = np.arange(a, b)[:, None]
        source = np.where(step[a:b] >= step[second[:, 0]], first, second)  # the step a chunk's maximum is from
        chunk = np.maximum(step[source, columns], 0)
        top = chunk.argmax(axis=0)
        x = np.concatenate([chunk.mean(axis=0), chunk[top, columns]]).astype(np.float64)
        error = w * (1 / (1 + np.exp(-(x @ model.weights + model.constant))) - y) / len(texts)
        d_weights += error * x
        d_constant += error
        d_chunk = np.repeat(error * model.weights[None, :FILTERS] / (b - a), b - a, axis=0)
        d_chunk[top, columns] += error * model.weights[FILTERS:]
        np.add.at(d_step, (source, np.broadcast_to(columns, source.shape)), d_chunk * (chunk > 0))
    of, hit = np.nonzero(d_step.T)  # by filter
    g = d_step[hit, of]
    raw = np.concatenate([raw, np.zeros(WIDTH - 1, np.uint8)])
    window = raw[where[hit, of][:, None] + np.arange(WIDTH)]
    seen = model.codes[window].reshape(len(hit), CODE * WIDTH)
    edges = np.searchsorted(of, np.arange(FILTERS + 1))
    d_filters = np.stack([g[a:b] @ seen[a:b] for a, b in zip(edges[:-1], edges[1:])])
    d_window = (model.filters.T[of] * g[:, None]).reshape(-1, CODE)
    d_codes = np.stack([np.bincount(window.reshape(-1), d, 256) for d in d_window.T], axis=1)
    d_codes[0] = 0
    return d_codes, d_filters.T, d_step.sum(axis=0), d_weights + 1e-4 * model.weights, np.float64(d_constant)


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 2000, longest: int = 50_000) -> QualityModel | None:
    """Fit a model on documents (doc_id, text) whose ``quality`` labels (doc_id, quality) give as 1 or 0.

    It learns from at most ``per_class`` labelled ids of either class, chosen by a
    hash of the id, with texts of up to ``longest`` bytes; each class weighs as much
    as it has labels in all, so scores are probabilities among the labelled texts.
    Null ids, other labels and labels without a document teach nothing. Without any
    labelled text there is no model.
    """
    given = labels.select("doc_id", "quality").where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    sizes = {r.quality: r["count"] for r in given.groupBy("quality").count().collect()}
    bad, fine = (given.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1))
    chosen = bad.union(fine)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= longest)
    # At most 2 * per_class ids are sent to all tasks, and as many texts come back.
    labelled = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", "text"), "text", "quality")
    rows = labelled.limit(2 * per_class).collect()
    if not rows:
        return None
    good = np.array([float(r.quality) for r in rows])
    found = {1: good.sum(), 0: len(rows) - good.sum()}
    weight = np.array([sizes[r.quality] / found[r.quality] for r in rows])
    return fit([r.text.encode() for r in rows], good, weight / weight.mean())


def quality_score(model: QualityModel | None, text: str | Column) -> Column:
    """The probability, from the whole text, that it is of good quality; null texts count as empty.

    Without a model every text has 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out: list[float] = []
        part: list[bytes] = []
        held = 0
        for text in texts if model else ():
            part.append((text.as_py() or "").encode())
            held += len(part[-1])
            if held > 1 << 20:
                out += model.predict(part).tolist()
                part, held = [], 0
        if part:
            out += model.predict(part).tolist()
        return pa.array(out if model else [0.5] * len(texts), pa.float64())

    return score(text)
