"""Corpus operators on small invented tables, against brute force where a result can be stated."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from conftest import data_dir
from wakeline.llm import (
    decontamination,
    hamming_search,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    substrings,
    tables,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard string, size int, start int"


def invented_texts() -> list[str | None]:
    """Made-up word salad with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(40, 300))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=50))
    texts += [texts[0]] * 5 + [texts[1] + " extra"] * 2 + [f"a{i} b{i} {passage} c{i}" for i in range(6)]
    return texts + [None, "", " \t\n", "one", "one two", "tick tock " * 60, " ".join(rng.choices(words, k=9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, text, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", len(text or ""), "x", 1, 2)
        for i, text in enumerate(invented_texts())
    ]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def plain_fingerprint(text: str | None) -> int:
    """SimHash of four-word shingles, bit by bit."""
    words = [w.lower() for w in (text or "").split()]
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(invented_texts())}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    assert {i: r.component_id for i, r in found.items()} == group
    assert simhash.drop_near_duplicates(docs).count() == len(set(group.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_texts_with_shared_or_missing_ids_each_stay(spark):
    texts = [" ".join(f"{c}{i}" for i in range(50)) for c in "abcde"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (3, texts[4]), (3, texts[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == texts
    assert Counter(r.doc_id for r in kept.collect()) == {1: 2, None: 2, 3: 1}


def test_every_path_links_close_fingerprints(spark):
    rng = random.Random(5)
    codes = {sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(60)}
    codes |= {rng.getrandbits(63) for _ in range(60)}
    table = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "fingerprint long")

    def groups(links) -> set[frozenset[int]]:
        joined = {c: {c} for c in codes}
        for a, b in links:
            if joined[a] is not joined[b]:
                joined[a] |= joined[b]
                for c in joined[b]:
                    joined[c] = joined[a]
        return {frozenset(g) for g in joined.values()}

    close = groups((a, b) for a in codes for b in codes if (a ^ b).bit_count() <= 4)
    for direct in (2048, 5):
        links = simhash.fingerprint_links(table, direct=direct).collect()
        assert groups((r.a % 2**64, r.b % 2**64) for r in links) == close


def test_repeated_windows_equal_a_count_of_all_windows(docs, empty):
    texts = invented_texts() + invented_texts()[:1]
    words = [(t or "").split() for t in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for w in words:
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((len(w), len(gone), hashlib.md5(kept.encode()).hexdigest()))
    found = substrings.remove_repeated(docs).select("n_words", "n_removed", F.md5(F.col("kept").cast("binary")))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert substrings.remove_repeated(empty).count() == 0


def test_mix_meets_targets_and_repeats_no_document_too_often(docs, empty):
    mixed = mixing.mixed_documents(docs, block_words=16).collect()
    sizes, taken, by_id = Counter(), Counter(), Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    for r in mixed:
        taken[r.source] += len(r.text.split())
        by_id[r.doc_id] += len(r.text.split())
    names = sorted((s for s in sizes if s), key=str) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weights[s] / open_weight for s in names}
        if not (over := {s for s in names if target[s] > 3 * sizes[s]}):
            break
        capped |= over
    for s in names:
        assert abs(taken[s] - target[s]) <= 32, s
    texts = dict(enumerate(invented_texts()))
    assert all(n <= 3 * len(texts[i].split()) * (2 if i == 0 else 1) for i, n in by_id.items())
    assert mixed and set(mixed[0].asDict()) == set(docs.columns)
    assert mixing.mixed_documents(empty).count() == 0


def test_permutation_is_one_for_any_size(spark):
    for size in (1, 2, 37, 256):
        column = mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(1))
        assert sorted(r[0] for r in spark.range(size).select(column).collect()) == list(range(size))


def test_growing_by_one_shard_moves_rows_only_there(docs, empty):
    rows = sharding.assign_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    counts = np.bincount(sharding.jump_hash(np.random.default_rng(1).integers(0, 2**62, 20_000), 8))
    assert counts.min() > 2300 and counts.max() < 2700
    assert sharding.assign_shards(empty).count() == 0


def test_benchmark_passages_are_found_with_substitutions(spark, empty):
    rng = random.Random(9)
    item = [f"q{rng.randint(0, 999)}" for _ in range(30)]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    filler = [f"f{i}" for i in range(200)]
    texts = [" ".join(filler + item), " ".join(changed + filler), " ".join(filler), " ".join(item[:8] + filler), None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "x")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_overlaps(table, benchmark).collect()}
    assert set(found) == {0, 1}
    assert (found[0].start, found[0].words, found[0].equal_words) == (200, 30, 30)
    assert {r.doc_id for r in decontamination.drop_contaminated(table, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0
    assert decontamination.benchmark_overlaps(table, benchmark.limit(0)).count() == 0


def test_offending_sentences_are_learned_from_document_labels(spark, empty):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(50)]

    def text(toxic: bool) -> str:
        parts = [" ".join(rng.choices(words, k=8)) for _ in range(6)]
        if toxic:
            parts[rng.randrange(6)] += " vile"
        return ". ".join(parts) + "."

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)] + [(300, None, 1), (301, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on_tables(table.drop("toxic"), table.drop("text"))
    scored = toxicity.score_documents(table, model).collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in scored if r.text)
    assert [r.toxicity for r in scored if not r.text] == [0.0, 0.0]
    bad = toxicity.offending_sentences(table, model).collect()
    assert len(bad) == 100 and all("vile" in r.sentence for r in bad)
    assert toxicity.train_on_tables(empty, table.drop("text")).scorer()("w1") < 0.01


def test_quality_rules_separate_held_out_texts(spark, empty):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        found = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(60)]
        rows.append((i, " ".join(w + "%%" * (i % 2) for w in found), 1 - i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_on_tables(table.drop("quality"), table.drop("text"))
    odd = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    scored = quality.with_statistics(table).select("quality", model.score().alias("score")).collect()
    assert model.rules and all((r.score >= 0.5) == bool(r.quality) for r in scored)
    assert all(0 <= r[0] <= 1 for r in quality.with_statistics(odd).select(model.score()).collect())
    assert quality.train_on_tables(empty, table.drop("text")).rules == []


def test_longest_rule_decides_and_the_classifier_does_elsewhere(spark):
    urls = ["http://A.org/x", "http://b.a.org/x/y?q", "a.org/x", None, "http://win-casino.net/", "http://museum.net/#a", "ftp://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = [(f"{h}.com", "/", v) for h, v in [("casino", "block"), ("casino-x", "block"), ("museum-x", "allow"), ("museum", "allow")]]
    labelled = spark.createDataFrame(known, "host string, path string, verdict string")
    judged = url_filter.judge(pages, labelled, {"org/": "allow", "a.org/x/": "block"}).orderBy("page_id").collect()
    assert [r.rule for r in judged] == ["org/", "a.org/x/", None, None, None, None, None]
    assert [r.host for r in judged] == ["a.org", "b.a.org", "", "", "win-casino.net", "museum.net", "org"]
    assert [judged[i].verdict for i in (0, 1, 4, 5)] == ["allow", "block", "block", "allow"]
    assert url_filter.judge(pages, labelled.limit(0), {}).where("verdict = 'allow'").count() == len(urls)


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(6)
    near = rng.getrandbits(63)
    codes = [near ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(60)] + [near] * 20
    table = spark.createDataFrame([*enumerate(codes), (None, 1), (99, None)], "id long, code long")
    found = hamming_search.nearest(table, table.where("id in (0, 70)"), 5).orderBy("query_id", "rank").collect()
    for q in (0, 70):
        best = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:5]
        assert [(r.distance, r.id) for r in found if r.query_id == q] == best
    assert hamming_search.nearest(table.limit(0), table, 5).count() == 0


def test_license_notices_are_found_in_running_text(spark, empty):
    notice = licenses.NOTICES["MIT"]
    texts = [f"some words {notice} and more", "x " * 500 + notice.upper(), "released under the same license", None, "", "one"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_notices(table).collect()
    assert {(r.doc_id, r.license, r.start) for r in found} == {(0, "MIT", 2), (1, "MIT", 500)}
    assert licenses.license_notices(empty).count() == 0


def test_notices_shorter_than_a_shingle_are_found(spark):
    texts = ["Some made-up words here. All rights reserved. And more.", "all rights reserved", "all rights are reserved", "rights reserved"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_notices(table).collect()
    assert {(r.doc_id, r.license, r.start) for r in found} == {(i, "LicenseRef-All-Rights-Reserved", at) for i, at in [(0, 5), (1, 0)]}
    own = licenses.license_notices(table, {"a": "Rights reserved!", "b": "more", "c": "..."}).collect()
    assert {(r.doc_id, r.license, r.start) for r in own} == {(0, "a", 6), (1, "a", 1), (3, "a", 0), (0, "b", 9)}


def test_notices_of_one_or_two_shingles_are_found_at_every_place(spark):
    own = {f"{n}-{i}": " ".join(f"n{n}x{i}x{j}" for j in range(n)) for n in (5, 6) for i in range(8)}
    texts = [f"{'a ' * (i % 2)}b{i} c{i} d{i} e{i} {text} f{i} g{i} h{i} k{i} l{i}" for i in range(40) for text in own.values()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.license_notices(table, own).collect()} == set(enumerate([*own] * 40))


def test_contaminated_texts_are_dropped_whatever_their_ids(spark):
    passages = [" ".join(f"{c}{i}" for i in range(20)) for c in "pqr"]
    rows = [(None, f"one {passages[0]}"), (None, "clean"), (1, f"two {passages[1]}"), (1, "clean too"), (2, f"three {passages[2]}")]
    rows += [(3, f"four {passages[0]}"), (3, "clean as well")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passages[0]), (None, passages[1]), (None, passages[2])], "item_id long, text string")
    kept = decontamination.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (1, "clean too"), (3, "clean as well")}
    found = decontamination.benchmark_overlaps(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(None, 7), (1, None), (2, None), (3, 7)}


def test_every_placement_of_substitutions_leaves_a_seed():
    for length, substituted in [(13, 2), (15, 3), (16, 3), (20, 4)]:
        item = np.arange(length, dtype=np.uint64)
        for places in combinations(range(1, length - 1), substituted):
            passage = item.copy()
            passage[list(places)] += np.uint64(1000)
            masks = range(len(decontamination.MASKS))
            assert any((decontamination.seeds(item, k) == decontamination.seeds(passage, k)).any() for k in masks), places


def test_a_repeated_id_adds_one_training_text(spark):
    table = spark.createDataFrame([(0, f"t{i}") for i in range(50)] + [(1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0)], "doc_id long, toxic int")
    found = {tuple(r) for r in tables.training_sample(table, labels, "toxic", 10).collect()}
    assert found == {(0, "t0", 1.0), (1, None, 0.0)}


def plain_overlap(passage: list[int], item: list[int], offset: int) -> tuple[int, int, int]:
    """The longest similar overlap by trying every start and end."""
    equal = {i for i in range(len(item)) if 0 <= i + offset < len(passage) and item[i] == passage[i + offset]}
    best = (0, 0, 0)
    for a in sorted(equal):
        for b in sorted(e for e in equal if e >= a):
            same = sum(a <= e <= b for e in equal)
            if 5 * same >= 4 * (b - a + 1) and b - a + 1 > best[1]:
                best = (a, b - a + 1, same)
    return best


def test_longest_overlap_equals_a_search_of_all():
    rng = random.Random(8)
    for _ in range(300):
        item = [rng.randint(0, 2) for _ in range(rng.randint(8, 30))]
        passage = [w if rng.random() < 0.7 else 9 for w in [5] * rng.randint(0, 4) + item]
        offset = rng.randint(-3, 6)
        assert decontamination.best_overlap(np.array(passage), np.array(item), offset) == plain_overlap(passage, item, offset)
    long = np.arange(50_000)
    assert decontamination.best_overlap(long, long, 0) == (0, 50_000, 50_000)


def test_benchmark_texts_of_any_length_are_found(spark):
    long = " ".join(f"n{i}" for i in range(50_000))
    texts = ["Is it so? Yes, it is.", "it so is", f"before {long}", None, "it is"]
    table = spark.createDataFrame([*enumerate(texts), (None, "IT IS")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "is it so"), (2, "it is"), (3, long), (4, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.words, r.equal_words) for r in decontamination.benchmark_overlaps(table, benchmark).collect()}
    assert found == {(0, 1): (0, 3, 3), (0, 2): (4, 2, 2), (2, 3): (1, 50_000, 50_000), (4, 2): (0, 2, 2), (None, 2): (0, 2, 2)}


def test_sources_are_drawn_for_each_output_shard(spark, docs):
    slots = {0: 5000, 1: 3000, 2: 0, 3: 2001}
    quotas = spark.createDataFrame(list(slots.items()), "source_no int, slots long")
    drawn = {(r.shard, r.source_no): r["count"] for r in mixing.shard_counts(quotas, 1000).collect()}
    assert {s: sum(n for (_, source), n in drawn.items() if source == s) for s in slots} == slots
    assert [sum(n for (shard, _), n in drawn.items() if shard == s) for s in range(11)] == [1000] * 10 + [1]
    firsts = [drawn[shard, 0] for shard in range(10)]
    assert len(set(firsts)) > 3 and all(420 < n < 580 for n in firsts)
    sized = docs.select("doc_id", "source", tables.word_count(F.col("text")).alias("size"))
    mix = mixing.plan_mix(sized, block_words=16, blocks_per_shard=50)
    per_shard = Counter(r.shard for r in mix.slots.collect())
    assert len(per_shard) > 5 and set(list(per_shard.values())) <= {50, per_shard[max(per_shard)]}


def test_the_source_mix_of_the_tables(spark):
    found = mixing.source_mix(spark, data_dir("sf0.001"))
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken", "first_shard"]
    rows = found.collect()
    assert all(r.taken <= 3 * r.size and (r.first_shard is None) == (r.taken == 0) for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(sum(r["size"] for r in rows), rel=0.02)
