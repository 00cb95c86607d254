"""Filtering web addresses by host and path rules, and by a classifier where no rule fits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import ship_package

#: Most labelled addresses that training uses.
TRAINING_URLS = 20_000
NGRAMS = (3, 4, 5)
_SLOTS = 1 << 18
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER),
            "path": F.regexp_extract(url, _AFTER_SCHEME, 2),
        }
    )


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a parent domain and the start of ``path``; else null."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        rule = F.when(fits, text).otherwise(rule)
    return rule


def _slots(text: bytes, salt: int) -> np.ndarray:
    """Hashed slot of each character n-gram of ``text``, its ends marked."""
    marked = np.frombuffer(b"^" + text + b"$", np.uint8).astype(np.uint64)
    found = []
    for n in NGRAMS:
        value = np.full(max(0, len(marked) - n + 1), salt * 8 + n, np.uint64)
        for i in range(n):
            value = (value ^ marked[i : i + len(value)]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(31)
        found.append(value >> np.uint64(46))
    return np.unique(np.concatenate(found)).astype(np.int64)


def url_slots(host: str, path: str) -> np.ndarray:
    """Slots of an address: the distinct n-grams of its host and, apart from them, of its path."""
    return np.concatenate([_slots(host.encode(), 0), _slots(path.encode(), 1)])


def train(hosts: list[str], paths: list[str], blocked: np.ndarray, steps: int = 200, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression for "blocked": one for each slot, then the bias.

    Without examples of both kinds all addresses get the verdict of the one
    kind; without any example all are allowed.
    """
    weights = np.zeros(_SLOTS + 1)
    if not len(blocked) or blocked.min() == blocked.max():
        weights[-1] = 10.0 if blocked.any() else -10.0
        return weights
    bags = [url_slots(host, path) for host, path in zip(hosts, paths)]
    slot, sizes = np.concatenate(bags), np.array([len(bag) for bag in bags])
    example = np.repeat(np.arange(len(bags)), sizes)
    scale = 1 / np.sqrt(np.maximum(1, sizes))
    speed = np.full(_SLOTS + 1, 1e-8)
    for _ in range(steps):
        logits = np.bincount(example, weights[slot], len(bags)) * scale + weights[-1]
        slope = (np.exp(-np.logaddexp(0, -logits)) - blocked) / len(bags)
        gradient = np.append(np.bincount(slot, (slope * scale)[example], _SLOTS), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        speed += gradient**2
        weights -= 0.3 * gradient / np.sqrt(speed)
    return weights


def judge(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], most: int = TRAINING_URLS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    ``rules`` maps a host and the start of a path, such as ``example.org/en/``,
    to ``allow`` or ``block``. The longest rule that fits an address decides. Where none fits, a logistic regression
    on hashed character n-grams of host and path does, trained on at most
    ``most`` rows of ``labelled`` (``host, path, verdict``). Addresses that are
    null or have no ``://`` have an empty host and path and are judged like
    any other. Columns of these five names in ``pages`` are replaced.
    """
    ship_package(pages.sparkSession)
    sample = (
        labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("blocked"))
        .where("host is not null and path is not null and blocked is not null")
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked")
        .limit(most)
        .toPandas()
    )
    weights = train(sample["host"].tolist(), sample["path"].tolist(), sample["blocked"].to_numpy())
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def block_score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            bags = [url_slots(host, path) for host, path in zip(hosts, paths)]
            logits = np.array([shared.value[bag].sum() / np.sqrt(max(1, len(bag))) for bag in bags]) + shared.value[-1]
            yield pd.Series(np.exp(-np.logaddexp(0, -logits)))

    judged = with_host_and_path(pages).withColumns({"rule": fitting_rule(rules), "block_score": block_score("host", "path")})
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(decided, learned))
