"""Finding license notices in documents by MinHash over text windows."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.tables import read_table

#: Notices that authors put into texts, by SPDX license identifier or, where SPDX lists none, a reference of that form.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Shingles in a window. A text's windows lie end to end; a notice's start at each of its shingles.
WINDOW_SHINGLES = 2
#: One minimum per band. A text window inside a notice always meets it; one that shares
#: a single shingle with an end of it does with a chance of 1 - (1/2) ** 8, over 99.6%.
BANDS = 8
#: The masks cover the sign bit too; without it, negative shingles would be the minimum of every band.
_MASKS = [random.Random(band).getrandbits(64) - 2**63 for band in range(BANDS)]


def _shingles(words: Column, length: int = SHINGLE_WORDS) -> Column:
    """Hash of each run of ``length`` words; of all words if there are fewer."""
    starts = F.slice(words, 1, F.greatest(F.least(F.size(words), F.lit(1)), F.size(words) - (length - 1)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, length)]))


def _bands(shingles: Column, step: int) -> Column:
    """The band values of all windows of ``shingles`` that start ``step`` apart."""

    def minima(window: Column) -> Column:
        members = [window[f"s{j}"] for j in range(WINDOW_SHINGLES)]
        return F.array(*[F.least(*[m.bitwiseXOR(F.lit(mask)) for m in members]) for mask in _MASKS])

    starts = F.sequence(F.lit(0), F.greatest(F.size(shingles) - 1, F.lit(0)), F.lit(step))
    windows = F.transform(
        starts, lambda i: F.struct(*[F.get(shingles, i + j).alias(f"s{j}") for j in range(WINDOW_SHINGLES)])
    )
    return F.flatten(F.transform(windows, minima))


def _with_words(texts: DataFrame) -> DataFrame:
    """``texts`` with the words of ``text``: runs of letters and digits, lower-cased."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return texts.withColumn("_words", words)


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Notices in the texts of ``docs``: ``doc_id, license, containment, start``.

    Windows of a text that share a MinHash band with a window of a notice
    retrieve it; it counts if the text holds at least :data:`MIN_CONTAINMENT`
    of its word shingles. A notice of one shingle or less is looked up among all
    runs of as many words. ``start`` is the place of the first shingle found
    among the text's words. All steps work on one row, so nothing is shuffled; exploding
    the retrieved notices, not a filter, drops the texts without any, because a
    filter would be pushed below the shingles and compute them again. Null and
    empty texts hold no notice; repeated rows give repeated results.
    """
    table = docs.sparkSession.createDataFrame(list(notices.items()), "license string, text string")
    known = (
        _with_words(table)
        .select("license", F.least(F.size("_words"), F.lit(SHINGLE_WORDS)).alias("length"), _shingles(F.col("_words")).alias("shingles"))
        .withColumn("bands", F.when(F.size("shingles") == 1, F.col("shingles")).otherwise(_bands(F.col("shingles"), 1)))
        .where("length > 0")
        .collect()
    )
    if not known:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("start")).limit(0)
    lengths = sorted({row.length for row in known})
    templates = F.array(
        *[
            F.struct(
                F.lit(row.license).alias("license"),
                F.lit(row.length).alias("length"),
                F.lit(sorted(set(row.bands))).alias("bands"),
                F.lit(list(dict.fromkeys(row.shingles))).alias("shingles"),
            )
            for row in known
        ]
    )

    def met(length: int) -> Column:
        """What the text shares with the notices of one shingle length."""
        runs = F.col(f"_runs{length}")
        alike = [row for row in known if row.length == length]
        single = sorted({row.shingles[0] for row in alike if len(row.shingles) == 1})
        longer = sorted({band for row in alike if len(row.shingles) > 1 for band in row.bands})
        found = [F.array_intersect(runs, F.lit(single))] if single else []
        return F.concat(*found, *([F.array_intersect(_bands(runs, WINDOW_SHINGLES), F.lit(longer))] if longer else []))

    runs = F.coalesce(*[F.when(F.col("notice.length") == n, F.col(f"_runs{n}")) for n in lengths])
    hit = (
        _with_words(docs.select("doc_id", "text"))
        .select("doc_id", *[_shingles(F.col("_words"), n).alias(f"_runs{n}") for n in lengths])
        .withColumn("met", F.concat(*map(met, lengths)))
        .withColumn("notice", F.explode(F.filter(templates, lambda t: F.arrays_overlap(t["bands"], F.col("met")))))
        .withColumn("runs", runs)
        .withColumn("common", F.array_intersect("notice.shingles", "runs"))
    )
    return hit.select(
        "doc_id",
        "notice.license",
        (F.size("common") / F.size("notice.shingles")).alias("containment"),
        (F.array_position("runs", F.get("common", F.lit(0))) - 1).cast("int").alias("start"),
    ).where(F.col("containment") >= MIN_CONTAINMENT)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, base_dir, "documents"))
