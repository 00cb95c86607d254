"""Text quality by a sparse ensemble of rules over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.tables import held_out, store, training_sample
from wakeline.session import ship_package
from wakeline.sources.tables import read_table

#: Most labelled documents that training uses.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.5
STATISTICS = (
    "words",
    "mean_word_bytes",
    "distinct_words",
    "distinct_lines",
    "words_per_line",
    "upper",
    "digits",
    "sentence_marks",
    "symbols",
    "other_scripts",
)
_BYTES = np.arange(256)
_SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?'\"-()"]
#: Which byte values count toward upper, digits, sentence_marks, symbols, other_scripts and white space.
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:?")),
        np.isin(_BYTES, _SYMBOLS),
        _BYTES >= 128,
        np.isin(_BYTES, list(b" \t\n\v\f\r")),
    ],
    axis=1,
).astype(np.int64)


def text_statistics(text: bytes | None) -> tuple[float, ...]:
    """The :data:`STATISTICS` of a UTF-8 text; all 0 for a text without words.

    Character classes are shares of the bytes that are not white space;
    distinct words and lines are shares of all words and lines.
    """
    found = (text or b"").split()
    if not found:
        return (0.0,) * len(STATISTICS)
    upper, digits, marks, symbols, other, space = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    visible = len(text) - space
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        float(len(found)),
        visible / len(found),
        len(set(found)) / len(found),
        len(set(lines)) / len(lines),
        len(found) / len(lines),
        upper / visible,
        digits / visible,
        marks / visible,
        symbols / visible,
        other / visible,
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``statistics``, replacing one of that name."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([text_statistics(text) for text in part], columns=STATISTICS, dtype="float64")

    return docs.withColumn("statistics", statistics(F.col("text").cast("binary")))


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds: each statistic named lies above or at most at a value."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        """True where all bounds hold on the ``statistics`` struct."""
        holds = F.lit(True)
        for name, above, value in self.bounds:
            statistic = F.col("statistics").getField(name)
            holds = holds & ((statistic > value) if above else (statistic <= value))
        return holds


@dataclass
class RuleEnsemble:
    """Weighted rules of a logistic model."""

    rules: list[tuple[Rule, float]]
    bias: float

    def score(self) -> Column:
        """Chance of label 1, as a column expression over the ``statistics`` struct."""
        logit = F.lit(self.bias)
        for rule, weight in self.rules:
            logit = logit + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def _paths(node, bounds: dict[tuple[str, bool], float]) -> Iterator[Rule]:
    """A rule for each path from the root of a fitted tree down to any node below it."""
    if bounds:
        yield Rule(tuple((name, above, value) for (name, above), value in sorted(bounds.items())))
    if node.subtreeDepth():
        name, value = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), bounds | {(name, False): min(value, bounds.get((name, False), value))})
        yield from _paths(node.rightChild(), bounds | {(name, True): max(value, bounds.get((name, True), value))})


def train(examples: DataFrame, trees: int = 12, depth: int = 3, sparsity: float = 0.002) -> RuleEnsemble:
    """Fit rules to ``examples`` (``statistics, label``), after Friedman and Popescu (2008).

    A small random forest proposes its paths as rules; a logistic regression
    with an L1 penalty weighs them and sets most weights to 0. Examples of only
    one label, or none, give a constant score.
    """
    counts = dict(examples.groupBy("label").count().collect())
    if len(counts) < 2:
        return RuleEnsemble([], 10.0 if 1.0 in counts else -10.0)
    fields = [F.col("statistics").getField(name).alias(name) for name in STATISTICS]
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples.select("label", *fields))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=10, seed=42).fit(table)
    found = {rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), {})}
    rules = sorted(found, key=lambda rule: rule.bounds)
    if not rules:
        share = counts[1.0] / sum(counts.values())
        return RuleEnsemble([], float(np.log(share / (1 - share))))
    names = [f"rule_{i}" for i in range(len(rules))]
    held = examples.select("label", *[rule.column().cast("double").alias(n) for rule, n in zip(rules, names)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=sparsity, standardization=False, maxIter=60)
    model = lasso.fit(VectorAssembler(inputCols=names, outputCol="features").transform(held).select("label", "features"))
    weights = model.coefficients.toArray()
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, weights) if w], float(model.intercept))


def train_on_tables(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> RuleEnsemble:
    """Train on at most ``most`` labelled documents outside the held-out third; other labels than 0 and 1 are ignored."""
    sample = training_sample(docs, labels, "quality", most)
    return train(store(with_statistics(sample).select("label", "statistics"), "quality-sample").coalesce(4))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_on_tables(docs, read_table(spark, base_dir, "labels"))
    scored = with_statistics(docs).select("doc_id", model.score().alias("score"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
