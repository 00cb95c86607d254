"""Toxic documents and their offending sentences by multiple-instance learning."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.tables import held_out, training_sample
from wakeline.session import ship_package
from wakeline.sources.tables import read_table

#: Most labelled documents that training uses.
TRAINING_DOCUMENTS = 4_000
THRESHOLD = 0.7
#: Features seen less often in the training texts get no weight.
MIN_COUNT = 10
#: Lengths of the word beginnings that count as features, so that a stem's many endings are learned together.
STEMS = range(3, 9)
#: Words whose weight a worker remembers at once.
_REMEMBERED = 500_000
_SENTENCE_END = re.compile(r"[.!?\n]+")
_PUNCTUATION = "\"#$%&'()*+,-/:;<=>@[\\]^_`{|}~"


def sentences(text: str | None) -> list[tuple[int, int]]:
    """Start and end of each sentence of ``text`` that is not blank."""
    spans, start = [], 0
    for stop in _SENTENCE_END.finditer(text or ""):
        spans.append((start, stop.end()))
        start = stop.end()
    spans.append((start, len(text or "")))
    return [(a, b) for a, b in spans if text and text[a:b].strip()]


def features(token: str) -> list[str]:
    """A lower-cased word without outer punctuation and, marked with a hyphen, its beginnings."""
    word = token.strip(_PUNCTUATION).lower()
    return [word, *(word[:n] + "-" for n in STEMS if n < len(word))] if word else []


class _WordWeights(dict):
    """Weights of whole words, summed from their features when first asked for."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights
        self.beginnings = {f[: STEMS.start] for f in weights}

    def __missing__(self, word: str) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        known = word.strip(_PUNCTUATION).lower()[: STEMS.start] in self.beginnings
        self[word] = weight = sum(self.weights.get(f, 0.0) for f in features(word)) if known else 0.0
        return weight


class _Numbers(dict):
    """Numbers its keys in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


@dataclass
class ToxicityModel:
    """Weights of the features that matter and the logit of a sentence without any."""

    weights: dict[str, float]
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to the chance that at least one sentence is toxic.

        The sentences' chances are combined by noisy-or; a text without
        sentences scores 0.
        """
        weight = _WordWeights(self.weights).__getitem__

        def score(text: str | None) -> float:
            parts = map(str.split, _SENTENCE_END.split(text or ""))
            logits = [self.bias + sum(map(weight, found)) for found in parts if found]
            return float(-np.expm1(-np.logaddexp(0, logits).sum())) if logits else 0.0

        return score


def train(
    texts: list[str | None], labels: np.ndarray, steps: int = 200, rate: float = 0.3, sparsity: float = 2e-4
) -> ToxicityModel:
    """Fit sentence weights to document labels.

    No sentence is labelled. A document's chance is the noisy-or of its
    sentences', and the gradient of its likelihood shares the blame for a toxic
    document among its sentences by how toxic each looks. An L1 penalty leaves
    weights only on features that labels speak for. Repeated texts count once.
    """
    vocabulary, word, lengths, sizes, truth = _Numbers(), array("q"), [], [], []
    for text, label in dict(zip(texts, labels)).items():
        bag = [found for part in _SENTENCE_END.split(text or "") if (found := part.split())]
        if bag:
            word.extend(vocabulary[w] for found in bag for w in found)
            lengths += map(len, bag)
            sizes.append(len(bag))
            truth.append(label)
    if len(set(truth)) < 2:
        return ToxicityModel({}, 10.0 if any(truth) else -10.0)
    word, sizes, truth = np.array(word), np.array(sizes), np.array(truth)
    document = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    sentence = np.repeat(np.arange(len(document)), lengths)

    numbers = _Numbers()
    pairs = [(i, numbers[f]) for i, w in enumerate(vocabulary) for f in features(w)]
    owner, feature = np.array(pairs, np.int64).reshape(-1, 2).T
    names = list(numbers)
    common = np.bincount(feature, np.bincount(word)[owner], len(names)) >= MIN_COUNT

    weights, bias = np.zeros(len(names)), float(np.log(0.1 / sizes.mean()))
    speed, bias_speed = np.full(len(names), 1e-8), 1e-8
    for _ in range(steps):
        word_weights = np.bincount(owner, weights[feature], len(vocabulary))
        logits = bias + np.bincount(sentence, word_weights[word], len(document))
        clean = np.add.reduceat(np.logaddexp(0, logits), starts)
        blame = np.where(truth == 1, -1 / np.expm1(np.clip(clean, 1e-9, 100)), 1.0)[document]
        slope = blame * np.exp(-np.logaddexp(0, -logits)) / len(truth)
        word_slope = np.bincount(word, slope[sentence], len(vocabulary))
        gradient = np.bincount(feature, word_slope[owner], len(names)) * common
        speed += gradient**2
        bias_speed += slope.sum() ** 2
        step = rate / np.sqrt(speed)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        bias -= rate / np.sqrt(bias_speed) * slope.sum()
    return ToxicityModel({names[i]: float(weights[i]) for i in np.flatnonzero(weights)}, float(bias))


def train_on_tables(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``most`` labelled documents outside the held-out third.

    Labels other than 0 and 1 are ignored. Without labels of both kinds every
    document gets the same extreme score.
    """
    sample = training_sample(docs, labels, "toxic", most).orderBy("doc_id", "text").toPandas()
    return train(sample["text"].tolist(), sample["label"].to_numpy())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the model's chance that the whole text is toxic.

    Null, empty and blank texts score 0. A column of that name is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        chance = model.scorer()
        for part in texts:
            yield pd.Series([chance(text) for text in part], dtype="float64")

    return docs.withColumn("toxicity", score("text"))


def offending_sentences(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Sentences that are toxic on their own: ``doc_id, start, sentence, score`` (start in characters)."""
    ship_package(docs.sparkSession)

    def locate(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chance = model.scorer()
        for part in parts:
            rows = [
                (doc_id, a, text[a:b].strip(), score)
                for doc_id, text in zip(part["doc_id"], part["text"])
                for a, b in sentences(text)
                if (score := chance(text[a:b])) >= threshold
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "sentence", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        locate, f"doc_id {kind}, start int, sentence string, score double"
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_on_tables(docs, read_table(spark, base_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
