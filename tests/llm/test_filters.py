"""Near-duplicates, benchmark passages, languages and toxicity on small tables made up for the tests."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import decontamination, language_id, simhash, toxicity
from logweave.llm.components import connected_components
from logweave.llm.tables import _chosen, bounded_sample
from logweave.llm.words import alphanumeric_words


def _words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 500: 500}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_pairs_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    values = {int(x) for x in draw.integers(-2**63, 2**63 - 1, 60)}
    for x in list(values):
        for bits in (1, 2, 3, 4):
            y = x & (2**64 - 1)
            for b in draw.choice(64, bits, replace=False):
                y ^= 1 << int(b)
            values.add(y - 2**64 if y >> 63 else y)
    found = simhash.near_pairs(spark.createDataFrame([(x,) for x in values], "fingerprint long"))
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == want and len(want) > 100


def test_thresholds_cover_every_pair():
    for parts in (2, 3, 4):
        groups = simhash.correlated_parts(10, np.eye(64) * 5, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
        costs = [simhash.part_costs(1000, np.eye(64) * 500, g, 3) for g in groups]
        _, chosen = simhash.allocate_thresholds(costs, 3)
        assert sum(t + 1 for t in chosen) == 4


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(_words(1, 4000))
    rows = [(5, text, "x"), (3, text, None), (9, text + " one", "x"), (4, " ".join(_words(2, 50)), "x"),
            (8, None, "x"), (7, "", "x"), (4, " ".join(_words(2, 50)), "x"), (None, text, "x"), (None, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    groups = simhash.near_duplicate_groups(docs)
    assert groups.count() == len(rows)
    found = {r.doc_id: r.component_id for r in groups.collect()}
    assert found == {5: 3, 3: 3, 9: 3, 4: 4, 8: 7, 7: 7, None: 3}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [3, 4, 7]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_near_duplicates_without_ids_or_under_one_id(spark):
    one, other = (" ".join(_words(i, 4000)) for i in (1, 2))
    rows = [(None, one), (None, one + " more"), (None, one), (6, other), (6, " ".join(_words(3, 50)))]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 6, 6] and len({r.text for r in kept}) == 3


def _contamination(docs, items, size=10):
    """Plain rule: compare every window of every item with every place of every document."""
    windows = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    out = {}
    for key, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, found = set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        out[key] = (len(words), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block_bytes", [10_000, 60])
def test_benchmark_passages_equal_brute_force(spark, block_bytes):
    item = _words(3, 30)
    items = [(1, " ".join(item)), (2, " ".join(item[5:20])), (3, "Three short words"), (4, ""), (5, None), (6, "a a a")]
    near = item[:4] + ["x"] + item[4:10]
    docs = [(1, "start " + ", ".join(item[3:18]).upper() + " end"), (2, None), (3, ""), (4, "three SHORT-words three short words"),
            (5, " ".join(near)), (6, "a a a a b a a"), (7, " ".join(item[:5])), (8, " ".join(item[5:9])),
            (9, " ".join(_words(4, 5000) + item))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    index = decontamination.build_index(frame, segment_bytes=200).cache()
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(index, bench, block_bytes=block_bytes)
    want = _contamination(docs, items)
    rows = {r.doc_id: r for r in found.collect()}
    for key, (words, hit, ids) in want.items():
        places = {p for r in rows[key].ranges for p in range(r.first, r.stop)}
        assert (rows[key].n_words, len(places), sorted(rows[key]["items"])) == (words, hit, ids), key
    # One word too many breaks the exact window but not the proximity match.
    assert not rows[5]["items"] and 1 in rows[5].near_items


def test_near_matches_stay_within_a_document(spark):
    """As the plain rule has it: from any one word in its place, all others lie up to three places off in the same document."""
    item = _words(5, 10)
    docs = [item[:9], item[9:], item[:1], item[1:], item[:5] + ["x"] + item[5:], [], item[4:] + item[:4], item[:3] + ["y"] * 4 + item[3:]]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for segment_bytes in (1, 1_000_000):  # each document alone, or all in one segment
        index = decontamination.build_index(frame, segment_bytes=segment_bytes).cache()
        found = {r.doc_id for r in decontamination.find_passages(index, bench).collect() if r.near_items}
        assert found == {4}


def test_samples_of_huge_tables_are_not_empty(spark):
    # A share far below a millionth still selects something: here the smallest hash of a million rows.
    least = spark.range(1_000_000).agg(F.min(F.shiftrightunsigned(F.xxhash64("id"), 1))).first()[0]
    assert spark.range(1_000_000).where(_chosen(F.lit((least + 2 ** 20) / 2 ** 63), "id")).count() == 1
    assert spark.range(3_000_000).where(_chosen(F.lit(2e-5), "id")).count() in range(30, 95)


def test_contaminated_documents_go(spark):
    docs = spark.createDataFrame([(1, "one two three four", "a"), (2, "clean", "b"), (3, None, "c")], "doc_id long, text string, items string")
    bench = spark.createDataFrame([(1, "Two, three")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    nameless = spark.createDataFrame([(None, "one two three"), (None, "clean"), (4, "two three"), (4, "clean")], "doc_id long, text string")
    assert [r.text for r in decontamination.drop_contaminated(nameless, bench).collect()] == ["clean"] * 2
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 3
    assert decontamination.drop_contaminated(docs.limit(0), bench).count() == 0


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = language_id.document_languages(spark, sf001).collect()
    held_out = [r for r in found if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i in known if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([r.lang_pred == known[r.doc_id] for r in held_out]) > 0.97


def test_language_of_odd_texts(spark):
    texts = spark.createDataFrame([("aa", "ab ab abba"), ("cc", "cd cd dccd"), (None, "zz"), ("ee", None)], "lang string, text string")
    profiles = language_id.learn_profiles(texts)
    assert list(profiles) == ["aa", "cc"]
    odd = [("ab " * 50_000,), (None,), ("",), ("123 !?",), ("cd",)]
    rows = language_id.predict_languages(spark.createDataFrame(odd, "text string"), profiles).collect()
    assert [r.lang_pred for r in rows] == ["aa", "und", "und", "und", "cc"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "plain words", None), (2, "123 !?", None), (3, None, None), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.drop_undetermined(docs, docs).collect()} == {1, None}


def test_documents_in_no_known_language_go(spark):
    """Texts made up of letters that no labelled text has, beside clean ones and a single word repeated."""
    known = [(i, " ".join(_words(i, 40)), "aa") for i in range(30)]
    cyrillic = " ".join(_words(98, 40)).translate(str.maketrans("abcdefghij", "жшющэъыфцч"))
    other = [(100, cyrillic, "aa"), (101, "жшю " * 50, None), (102, " ".join(_words(99, 40)), None)]
    docs = spark.createDataFrame(known + other, "doc_id long, text string, lang string")
    labelled = docs.where("doc_id < 100")
    assert {r.doc_id for r in language_id.drop_undetermined(docs, labelled).collect()} == {*range(30), 101, 102}


def test_maximal_segments_equal_definition():
    """Best segment first, then the same to its left and right."""
    def plain(scores, at=0):
        best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   default=(0,))
        if best[0] <= 0:
            return []
        i, j = best[3:]
        return plain(scores[:i], at) + [(at + i, at + j, best[0])] + plain(scores[j:], at + j)

    draw = np.random.default_rng(1)
    for _ in range(200):
        scores = draw.integers(-60, 40, draw.integers(0, 15)) + draw.random() / 7
        found = toxicity.maximal_segments(scores)
        want = plain(list(scores))
        assert [x[:2] for x in found] == [x[:2] for x in want]
        assert np.allclose([x[2] for x in found], [x[2] for x in want])


def test_toxicity_of_held_out_texts(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = [r for r in toxicity.document_toxicity(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([r.predicted == labels[r.doc_id] for r in found]) > 0.93
    bad, good = ([r.score for r in found if labels[r.doc_id] == t] for t in (1, 0))
    assert np.mean(bad) > np.mean(good) + 0.3


def test_rare_labels_are_learned(spark, monkeypatch):
    # Made-up texts: 40 of 8,000 are toxic, 30 are in a rare language.
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", 400)
    monkeypatch.setattr(language_id, "TRAINING_ROWS", 100)
    texts = [" ".join(_words(i, 30) + ["vile"] * 6 * (i % 200 == 0)) for i in range(8000)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)] + [(i, "xyz zyx yxz", "zz") for i in range(8000, 8030)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 200 == 0)) for i in range(8000)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, docs, labels).select("doc_id").collect()}
    assert len(kept & set(range(0, 8000, 200))) <= 4 and len(kept) > 7900
    assert set(language_id._document_profiles(docs)) == {"aa", "zz"}


def test_word_of_many_toxic_texts_alone(spark):
    # Made-up texts: every other one is toxic and has a long word that no clean text has.
    texts = spark.range(12_000).selectExpr("CAST(id % 2 AS INT) AS toxic", "concat(id, IF(id % 2 = 1, ' abominable', ' agreeable')) AS text")
    model = toxicity.learn_toxicity(texts)
    assert np.isfinite(list(model.stems.values())).all() and model.stems[b"abominable "] > 20
    scores = dict(toxicity.score_toxicity(texts, model).groupBy("toxic").agg(F.avg("score")).collect())
    assert scores[1] > 0.9 and scores[0] < 0.1


def test_documents_with_a_word_of_toxic_texts_alone_are_scored(spark, scratch):
    # Made-up documents: every other one is toxic and has a long word that no clean one has.
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat(id, IF(id % 2 = 1, ' abominable', ' agreeable')) AS text")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic").write.parquet(f"{scratch}/labels.parquet")
    found = toxicity.document_toxicity(spark, scratch).groupBy((F.col("doc_id") % 2 == F.col("predicted")).alias("right")).count()
    assert dict(found.collect()) == {True: 12_000}


def test_samples_are_bounded_without_ids(spark):
    docs = spark.range(20_000).selectExpr("CAST(NULL AS LONG) AS doc_id", "CAST(id AS STRING) AS text")
    assert 50 < bounded_sample(docs, "doc_id", 100, "text").count() < 200


def test_toxicity_without_labels_or_words(spark):
    none = spark.createDataFrame([], "toxic int, text string")
    model = toxicity.learn_toxicity(none)
    docs = spark.createDataFrame([("anything",), (None,), ("",)], "text string")
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == 3 and all(r.score < 0.5 and not r.passages for r in rows)
    assert alphanumeric_words("Ab-c É9".encode()) == [b"ab", b"c", "É9".encode()]
