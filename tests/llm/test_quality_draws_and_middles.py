"""Quality scores, importance resampling and fill-in-the-middle against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from churnlake.llm import middles, quality, queries, resampling

DOCS = "doc_id long, text string, lang string, score double, words string, output string"
ODD = [None, "", " \n\t", "word", "word", "ÀÉ ıİ ß\x85 x  <M> \n\n", "Ünï 漢字🙂 cödé  " * 3, "many words " * 40_000]


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "en", 1.0, "clash", None) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(seed: int, doc_id) -> str:
    return hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()


# Importance resampling


def expected_draw(docs, target, percent, least, longest):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = corpus.total(), wanted.total()
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in found)
        u = (int(digest(2024, doc_id)[:8], 16) + 0.5) / 4294967296
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), words >= least))
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = drawn[: percent * len(drawn) // 100]
    ranks = Counter()
    out = []
    for r in rows:
        places = [i + 1 for i, d in enumerate(drawn) if d[:4] == r[:4]]
        out.append((*r[:4], places[ranks[r]] if ranks[r] < len(places) else None))
        ranks[r] += 1
    return out


def by_text(rows):
    return sorted(map(repr, map(tuple, rows)))


@pytest.mark.parametrize("percent,longest", [(10, 1), (37, 3), (100, 1)])
def test_draw_equals_brute_force(spark, percent, longest):
    rnd = random.Random(percent)
    words = ["Alpha", "beta", "gamma9", "délta", "漢字", "x", "yes-no"]
    texts = ODD + [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(300)] + ["same text here " * 9] * 40
    ids = [*range(len(texts) - 20), *[None] * 10, *[5] * 10]
    target = ["alpha beta délta", "Beta! x", None, ""]
    out = resampling.resample(documents(spark, texts, ids), documents(spark, target), percent=percent, longest_run=longest)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert by_text(out.collect()) == by_text(expected_draw(list(zip(ids, texts)), target, percent, 20, longest))


def test_draw_from_little_or_nothing(spark):
    none = documents(spark, [])
    assert resampling.resample(none, none).count() == 0
    assert [r["rank"] for r in resampling.resample(documents(spark, ODD), none).collect()] == [None] * len(ODD)


def test_bracket_grows_until_it_holds_the_cutoff(spark):
    rows = spark.range(10_000).selectExpr("id as doc_id", "if(id % 3 = 0, 5, id) as score")
    scores = sorted((5 if i % 3 == 0 else i for i in range(10_000)), reverse=True)
    for drawn in (1, 5000, 7000, 10_000):
        low, high, above = resampling.bracket(rows, drawn, 10_000, error=0.01)
        assert low <= scores[drawn - 1] <= high and above == sum(s > high for s in scores) < drawn


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = " ".join(map(str, range(50)))
    whole = np.concatenate([b for _, b in resampling.features(text, 3, 10_000)])
    monkeypatch.setattr(resampling, "BLOCK", 7)
    parts = list(resampling.features(text, 3, 10_000))
    assert sum(n for n, _ in parts) == 50 and len(whole) == 50 + 49 + 48
    assert sorted(np.concatenate([b for _, b in parts])) == sorted(whole)


# Fill-in-the-middle


def expected_middle(doc_id, text, unit):
    text = text or ""
    pattern = r"(?s)." if unit == "characters" else r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
    units = re.findall(pattern, text)
    h = [int(digest(42, doc_id)[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["words", "characters"])
def test_middles_equal_brute_force_and_are_restored(spark, unit):
    rnd = random.Random(1)
    letters = [" ", "\n", "a", "é", "漢", "🙂", "<", "S>", "\x85", "\x1c"]
    texts = ODD + ["".join(rnd.choices(letters, k=rnd.randint(0, 40))) for _ in range(400)]
    ids = [*range(len(texts) - 1), None]
    out = middles.fill_in_middle(documents(spark, texts, ids), unit=unit)
    rows = out.withColumn("restored", middles.restored()).collect()
    assert [tuple(r)[:6] for r in rows] == [expected_middle(i, t, unit) for i, t in zip(ids, texts)]
    assert [r.restored for r in rows] == [t or "" for t in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert middles.fill_in_middle(documents(spark, [])).count() == 0


def test_places_convert_both_ways():
    text = "aé漢🙂b" * 3
    places = middles.Places(np.frombuffer(text.encode(), np.uint8))
    for char in range(len(text) + 1):
        byte = len(text[:char].encode())
        assert places.byte_of(char) == byte and places.char_of(byte) == char
    assert places.chars == len(text)


# Quality


def sample_texts(rnd: random.Random, n: int) -> tuple[list[str], np.ndarray]:
    """Sentences, and every third time the same with table bars between the words."""
    words = ["".join(rnd.choices("abcdeilnorst", k=rnd.randint(2, 9))) for _ in range(300)]
    good = np.array([float(i % 3 > 0) for i in range(n)])
    return [(" " if g else " | ").join(rnd.choices(words, k=rnd.randint(5, 300))) for g in good], good


def test_quality_is_learned_and_found_on_held_out_rows(spark):
    texts, good = sample_texts(random.Random(2), 360)
    labels = [(i, int(g)) for i, g in enumerate(good[:240])] + [(None, 1), (3000, 0), (1, None), (2, 7)]
    docs = documents(spark, texts + ODD)
    model = quality.train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    rows = docs.select("doc_id", quality.quality_score(model, "text").alias("p")).orderBy("doc_id").collect()
    found = np.array([r.p for r in rows])
    assert ((found[240:360] >= 0.3) == good[240:]).mean() > 0.95
    assert len(found) == 360 + len(ODD) and ((found >= 0) & (found <= 1)).all()
    assert found[360] == found[361] and found[363] == found[364]


def test_quality_without_labels(spark):
    docs, labels = documents(spark, ODD), spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    assert model is None
    assert [r.p for r in docs.select(quality.quality_score(model, "text").alias("p")).collect()] == [0.5] * len(ODD)


def test_score_does_not_depend_on_the_other_texts():
    texts, good = sample_texts(random.Random(4), 60)
    model = quality.fit([t.encode() for t in texts], good, np.ones(60), least_steps=24)
    several = [b"", b"x", *(t.encode() for t in texts), "long | text ".encode() * 5000]
    alone = [model.predict([t])[0] for t in several]
    assert np.allclose(model.predict(several), alone, atol=1e-5)


def test_gradient_equals_small_differences():
    texts, good = sample_texts(random.Random(5), 6)
    raw, weight = [t.encode() for t in texts], np.arange(1.0, 7.0)
    model = quality.fit(raw, good, weight, least_steps=12)
    grads = dict(zip(("codes", "filters", "bias", "weights", "constant"), quality.gradients(model, raw, good, weight)))

    def loss() -> float:
        p = model.predict(raw)
        return float(-(weight * np.log(np.where(good == 1, p, 1 - p))).mean())

    for name, at in (("filters", (3, 5)), ("filters", (20, 9)), ("codes", (ord("e"), 2)), ("weights", (4,)), ("bias", (7,))):
        part = getattr(model, name)
        before = part[at]
        size = 1e-3
        part[at] = before + size
        up = loss()
        part[at] = before - size
        slope = (up - loss()) / (2 * size)
        part[at] = before
        assert slope == pytest.approx(grads[name][at], abs=2e-3, rel=0.05)


# The jobs over whole tables


def test_jobs_report_every_document(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = queries.read(spark, folder, "documents").select("doc_id", "text").collect()
    target = [r.text for r in queries.read(spark, folder, "benchmark").collect()]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    drawn = queries.benchmark_like_documents(spark, folder).collect()
    assert by_text(drawn) == by_text(expected_draw([(r.doc_id, r.text) for r in docs], target, 10, 20, 1))
    moved = queries.filled_in_middles(spark, folder).collect()
    want = [(*row[:5], sha(row[5]), sha(r.text or "")) for r in docs for row in [expected_middle(r.doc_id, r.text, "words")]]
    assert by_text(moved) == by_text(want)
    scores = queries.document_quality(spark, folder).collect()
    assert Counter(r.doc_id for r in scores) == Counter(r.doc_id for r in docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in scores)
