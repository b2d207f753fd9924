"""Language identification with string kernels.

The kernel of two texts counts the byte n-grams of several lengths that occur
in both, whatever their number, relative to those in each (a blended-spectrum
presence kernel). Labelled landmark texts give a Nyström approximation of it,
and kernel ridge regression separates each language from the rest. Whole
batches of texts are scored by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Lengths of the n-grams, in bytes of the lower-case text.
LENGTHS = (2, 3, 4)
#: n-grams are hashed to so many places.
PLACES = 1 << 13
UNKNOWN = "und"


def presence(text: str) -> np.ndarray:
    """Which n-grams a text has, as a vector of length one."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    out = np.zeros(PLACES, np.float32)
    for at in range(0, len(raw), 1 << 20):
        code = raw[at : at + (1 << 20) + max(LENGTHS)].astype(np.uint32)
        gram = code
        for n in range(2, max(LENGTHS) + 1):
            gram = gram[:-1] * np.uint32(0x01000193) ^ code[n - 1 :]
            if n in LENGTHS:
                out[(gram * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(19)] = 1
    return out / max(1.0, float(np.sqrt(out.sum())))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without any letter.

        Of languages that are equally likely, the first in the alphabet is taken.
        """
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for at in range(0, len(known), 256):
            part = known[at : at + 256]
            kernel = np.stack([presence(texts[i]) for i in part]) @ self.landmarks.T
            f = kernel.astype(np.float64) @ self.weights
            best = f.argmax(axis=1)
            odds = np.exp(4 * (f - f.max(axis=1, keepdims=True)))
            for i, b, s in zip(part, best, 1 / odds.sum(axis=1)):
                names[i], scores[i] = self.languages[b], float(s)
        return names, scores


def fit(texts: list[str], languages: list[str], landmarks: int = 96, ridge: float = 1e-2) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression; the first texts of each language, equally many, are landmarks."""
    names = sorted(set(languages))
    x = np.stack([presence(t) for t in texts])
    each = max(1, landmarks // len(names))
    marks = x[[i for name in names for i in [i for i, l in enumerate(languages) if l == name][:each]]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    z = (x @ marks.T).astype(np.float64) @ root
    of = np.array([[1.0 if n == l else -1.0 for n in names] for l in languages])
    size = of.shape[0] / (2 * np.maximum((of > 0).sum(axis=0), 1))  # languages weigh alike
    weight = size[(of > 0).argmax(axis=1)][:, None]
    w = np.linalg.solve(z.T @ (weight * z) + ridge * len(texts) * np.eye(z.shape[1]) / z.shape[1], z.T @ (weight * of))
    return LanguageModel(names, marks, root @ w)


def train_language_model(labelled: DataFrame, per_language: int = 200, longest: int = 20_000) -> LanguageModel | None:
    """Fit a model on up to ``per_language`` texts of every language in (text, lang).

    The sample is bounded so that it fits the driver: it is taken by a hash of
    the text from texts of up to ``longest`` bytes with a letter. Rows without
    text or language teach nothing; without any other rows there is no model.
    """
    usable = labelled.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.octet_length("text") <= longest)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    rows = usable.withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("rank", "lang").collect()
    return fit([r.text for r in rows], [r.lang for r in rows]) if rows else None


def predicted_language(model: LanguageModel | None, text: Column | str) -> Column:
    """A struct (lang, score) for a text column, from the whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if there is no model.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist()) if model else ([UNKNOWN] * len(texts), [0.0] * len(texts))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)
