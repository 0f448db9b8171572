"""Text fingerprints on small texts made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from logweave.llm import order_minhash
from logweave.llm.order_minhash import fingerprint_slots, fingerprint_text, likeness


def _words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def test_fingerprint_equals_plain_rule(spark):
    """Number each sequence by occurrence, then take the two lowest hashes of each slot in the order of the text."""
    line = _words(1, 7)
    texts = [" ".join(_words(2, 300)), " ".join(line * 20 + _words(3, 40) + line * 3), "a " * 500, " \n", "one\ttwo", "é  x y\x0bz"]
    split = [[w for w in re.split(r"[\x20\x09-\x0D]+", t) if w] for t in texts]
    rows = [(n, i, w[i:i + 5]) for n, w in enumerate(split) for i in range(len(w))]
    frame = spark.createDataFrame(rows, "text int, place long, words array<string>")
    hashed = frame.select("text", "place", F.xxhash64(*(F.get("words", F.lit(k)) for k in range(5))).alias("h")).collect()
    mask = (1 << 63) - (1 << 28)
    seen, numbered = {}, []
    for r in sorted(hashed):
        occurrence = seen[r.text, r.h & mask] = seen.get((r.text, r.h & mask), -1) + 1
        numbered.append((r.text, r.place, r.h & mask, occurrence))
    again = spark.createDataFrame(numbered, "text int, place long, h long, n int").select(
        "text", "place", F.when(F.col("n") == 0, F.col("h")).otherwise(F.xxhash64("h", "n")).alias("h")).collect()
    slots = {}
    for r in again:
        slots.setdefault((r.text, (r.h & mask) >> 57), []).append((r.h & mask, r.place))
    lowest = {key: sorted(found)[:2] for key, found in slots.items()}
    found = spark.createDataFrame(enumerate(texts), "n int, text string").select("n", fingerprint_slots(F.col("text"))).collect()
    assert {n: [x >> 32 for x in s] for n, s in found} == {n: sorted(s for t, s in slots if t == n) for n in range(len(texts))}
    # Slots agree between two texts exactly if their lowest sequences and the order of these do.
    value = {(n, x >> 32): x for n, s in found for x in s}
    in_order = {key: ([h for h, _ in v], [p for _, p in v] == sorted(p for _, p in v)) for key, v in lowest.items()}
    for a in value:
        for b in value:
            assert (value[a] == value[b]) == (a[1] == b[1] and in_order[a] == in_order[b])


def test_likeness_falls_with_edits_and_moves(spark):
    words = _words(4, 600)
    swapped = words[300:] + words[:300]
    texts = [words, words[:590] + _words(5, 10), words[:300] + _words(5, 300), swapped, _words(6, 600), [], []]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "n int, text string").select(
        "n", fingerprint_slots(F.col("text")).alias("f"))
    pairs = frame.alias("a").join(frame.alias("b"), F.col("a.n") <= F.col("b.n"))
    found = {(a, b): x for a, b, x in pairs.select("a.n", "b.n", likeness(F.col("a.f"), F.col("b.f"))).collect()}
    assert found[0, 0] == 1 and found[5, 6] == 1 and found[0, 5] == 0
    assert 1 > found[0, 1] > 0.8 > found[0, 3] > found[0, 4] and 0.8 > found[0, 2] > found[0, 4] == 0
    assert 0.2 < found[0, 3] < 0.8  # the same sequences, but half of the pairs in another order


def test_edited_texts_follow_the_order_of_ids(spark):
    odd = [(5, "abcdé"), (7, None), (7, None), (9, "xyz"), (None, "12345"), (-3, "long " * 5000), (2 ** 40, "Q")]
    frame = spark.createDataFrame(odd, "doc_id long, text string").withColumn("head", F.lit("clash")).repartition(3)
    found = order_minhash.compare_with_next(frame).collect()
    assert len(found) == len(odd)
    edited = {-3: "long " * 2500 + "abcdé", 5: "abc", 7: "", 9: "xyQ", 2 ** 40: "Q", None: "123"}
    for r in found:
        assert r.edited_sha256 == hashlib.sha256(edited[r.doc_id].encode()).hexdigest(), r.doc_id
        assert (r.near_next is None) == (r.doc_id is None)
    assert order_minhash.compare_with_next(frame.limit(0)).count() == 0
    many = spark.range(0, 3000, 3).repartition(7)
    assert {tuple(r) for r in order_minhash.following_ids(many, "id").collect()} == {(i, (i + 3) % 3000) for i in range(0, 3000, 3)}


def test_fingerprint_as_text(spark):
    row = spark.range(1).select(fingerprint_text(F.array(F.lit(5), F.lit(63 << 32 | 255)).cast("array<long>")), fingerprint_text(fingerprint_slots(F.lit(None)))).first()
    assert tuple(row) == ("00000000053f000000ff", "")
