"""Toxicity by multiple-instance learning: only documents carry labels.

A sentence's probability is a logistic model over its words and word beginnings;
a document is toxic if any sentence is: 1 - (1 - leak) * product(1 - p), a
noisy-or whose leak is the share of toxic labels that no text explains. The
weights are fitted by gradient steps on the documents' labels through that
noisy-or, and the fitted sentence model then points at the offending sentences.

Training uses at most ``max_labelled`` labelled documents, chosen by hash.
Null and empty texts score the leak, as do texts without known evidence; an
empty label table gives every document the same small score. Repeated rows are
scored each; further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.passes import keep_texts

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
STEMS = (3, 4, 5, 6)
MAX_LABELLED = 6_000


def features(word: str) -> list[str]:
    """The word itself and its beginnings, so that new endings are recognised."""
    return [word, *(word[:k] + "*" for k in STEMS if len(word) >= k)]


@dataclass
class SentenceModel:
    weights: dict[str, float]
    bias: float
    leak: float

    def word(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))


def fit(rows: list[tuple[str, int]], rounds: int = 200, max_features: int = 3000) -> SentenceModel:
    """Fit on (text, label) rows: pick features by evidence, then train through the noisy-or."""
    seen = [Counter(), Counter()]
    texts = [(t or "").lower() for t, _ in rows]
    labels = np.array([y for _, y in rows], float)
    for text, y in zip(texts, labels):
        seen[int(y)].update({f for w in set(WORD.findall(text)) for f in features(w)})
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    if not toxic or not clean:
        return SentenceModel({}, -6.0, 0.01)
    # Evidence: clearly more frequent in toxic documents, beyond what chance allows.
    gain = {}
    for f, a in seen[1].items():
        expected = (a + seen[0][f]) * toxic / len(labels)
        z = (a - expected) / np.sqrt(expected * clean / len(labels) + 0.25)
        if a >= 3 and z > 4:
            gain[f] = z
    vocabulary = {f: i for i, f in enumerate(sorted(gain, key=lambda f: (-gain[f], f))[:max_features])}
    docs, sents, feats = [], [], []
    known: dict[str, list[int]] = {}
    n_sentences = 0
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text):
            hit = set()
            for w in WORD.findall(sentence):
                if w not in known:
                    known[w] = [vocabulary[f] for f in features(w) if f in vocabulary]
                hit.update(known[w])
            if hit:
                docs.append(d)
                feats.extend(hit)
                sents.extend([n_sentences] * len(hit))
                n_sentences += 1
    docs, sents, feats = (np.array(x, int) for x in (docs, sents, feats))
    # Offending sentences are rare. A higher start leaves each sentence a small residue that
    # adds up over a long clean text.
    w, bias, leak = np.full(len(vocabulary), 1.0), -4.0, 0.02
    step = np.zeros(len(w) + 1)
    for _ in range(rounds if n_sentences else 0):
        p = 1 / (1 + np.exp(-(bias + np.bincount(sents, w[feats], n_sentences))))
        p = np.clip(p, 1e-6, 1 - 1e-6)
        none = (1 - leak) * np.exp(np.bincount(docs, np.log1p(-p), len(texts)))
        # d(log likelihood)/dz of a sentence: p * (y / P(doc) - 1), since dP/dz = none * p.
        pull = p * np.where(labels[docs] == 1, none[docs] / np.maximum(1 - none[docs], 1e-6), -1.0)
        slope = np.append(np.bincount(feats, pull[sents], len(w)) - 0.05 * w, pull.sum())
        step += slope ** 2
        move = 0.3 * slope / np.sqrt(step + 1e-9)
        w, bias = w + move[:-1], bias + move[-1]
    explained = np.bincount(docs, minlength=len(texts)) > 0
    leak = float(labels[~explained].mean()) if (~explained).any() else 0.01
    return SentenceModel(dict(zip(vocabulary, w.tolist())), float(bias), min(max(leak, 0.001), 0.25))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> SentenceModel:
    """Join texts to labels and fit on a bounded sample of them."""
    marks = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("i"), F.col(label_col).cast("int").alias("y"))
             .groupBy("i").agg(F.max("y").alias("y"))
             .orderBy(F.xxhash64("i"), "i").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("t"))
    rows = texts.join(F.broadcast(marks), "i").select("i", "t", "y").toArrow()
    rows = rows.sort_by([("i", "ascending"), ("t", "ascending")])
    return fit(list(zip(rows["t"].to_pylist(), rows["y"].to_pylist())))


def scorer(model: SentenceModel, sentence_threshold: float = 0.5
           ) -> Callable[[str | None], tuple[float, list[dict]]]:
    """A function from a text to its score and its offending sentences, with its own word cache."""
    known: dict[str, float] = {}
    checked: set[str] = set()

    def judge(text: str | None) -> tuple[float, list[dict]]:
        text, none, spans = text or "", 1 - model.leak, []
        words = set(WORD.findall(text.lower()))
        for w in words - checked:
            if x := model.word(w):
                known[w] = x
        if len(checked) > 500_000:
            checked.clear()
        checked.update(words)
        if known.keys().isdisjoint(words):
            return 1 - none, spans
        for m in SENTENCE.finditer(text):
            hits = {w for w in WORD.findall(m[0].lower()) if w in known}
            if hits:
                found = {f for w in hits for f in features(w) if f in model.weights}
                z = model.bias + sum(model.weights[f] for f in found)
                p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                none *= 1 - p
                if p >= sentence_threshold:
                    spans.append({"start": m.start(), "end": m.end(), "score": float(p)})
        return float(1 - none), spans

    return judge


def score(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text",
          sentence_threshold: float = 0.5) -> DataFrame:
    """Per document its score and the character spans of its offending sentences."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("offending", pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])

    def run(batches):
        judge = scorer(model, sentence_threshold)
        for batch in batches:
            found = [judge(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], schema.field("offending").type)], schema=schema)

    return (docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
            .mapInArrow(run, "doc_id long, score double, "
                             "offending array<struct<start:int,end:int,score:double>>"))


def without_toxic(docs: DataFrame, model: SentenceModel, reject_from: float,
                  text_col: str = "text") -> DataFrame:
    """The documents that score below ``reject_from``, all their columns as they are."""
    def make_judge():
        judge = scorer(model)
        return lambda text: judge(text)[0] < reject_from

    return keep_texts(docs, text_col, make_judge)
