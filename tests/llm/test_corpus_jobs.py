"""Language model, archives, token totals, nearest vectors, URL rules and mixing on small made-up tables."""

import hashlib
import math
import os
from collections import Counter

import numpy as np

import corpus_pipeline
from logweave.llm import language_model, mixing, nearest, token_totals, url_rules, warc


def test_language_model_beats_word_shares_on_held_out_texts(spark, sf001):
    rows = language_model.document_scores(spark, sf001).collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b" "]
             for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts = Counter(w for r in rows if not r.held_out for w in texts[r.doc_id])
    total = sum(counts.values())
    for r in rows:
        words = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-6)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
    # Context helps in every language, also in those with few texts.
    languages = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    gains = Counter()
    for r in rows:
        if r.held_out:
            gains[languages[r.doc_id]] += r.score - r.base_score
    assert len(gains) > 3 and all(gain > 0 for gain in gains.values())


def test_language_model_equals_plain_computation():
    draw = np.random.default_rng(3)
    # Two frequent words; the others by their endings, two to a class.
    held = {b" ": 3, b"a": 9, b"xb": 4, b"yb": 3, b"c": 5, b"d": 3, b"xd": 7}
    vocabulary = language_model.Vocabulary(60, 12, held, 2, 2)
    rare = {b"b": 2, b"xc": 1, b"yd": 2, b"z": 1}
    for word, n in rare.items():
        vocabulary.rare_tokens[vocabulary.class_of(word)] += n
        vocabulary.rare_words[vocabulary.class_of(word)] += 1
    start, symbols = (draw.normal(0, 0.3, language_model.LogBilinear(vocabulary.share()).weights().shape) ** 2 for _ in range(2))
    vectors = draw.normal(0, 0.3, (3, 3, language_model.DIMENSIONS)).astype(np.float32)
    scorer = language_model.Scorer(vocabulary, language_model.Weights(start, symbols, vectors))
    model, inside = language_model.LogBilinear(vocabulary.share(), symbols), scorer.inside
    symbol = lambda w: list(held).index(w) if w in (b" ", b"a") else 2 + vocabulary.class_of(w)

    def chance(word, last, before):
        exps = np.exp((model.last[last] + model.before[before]) @ model.word.T + model.bias)
        result = exps[symbol(word)] / exps.sum()
        if symbol(word) > 1:
            number = symbol(word) - 2
            alike = [w for w in held if symbol(w) == symbol(word)]
            counts = [held[w] + 0.5 for w in alike] + [vocabulary.rare_tokens[number] + 0.5]
            rows = [*range(len(alike)), 2]
            exps = counts * np.exp(vectors[number][rows] @ (inside.last[last] + inside.before[before]))
            result *= exps[alike.index(word) if word in held else -1] / exps.sum()
            if word not in held:
                result *= (rare.get(word, 0) + 0.5) / (vocabulary.rare_tokens[number] + 0.5 * (vocabulary.rare_words[number] + 1))
        return result

    # All words, and one unseen word for each class.
    unseen = [next(w for w in (b"qb", b"qc", b"qd", b"q") if vocabulary.class_of(w) == c) for c in range(3)]
    assert math.isclose(sum(chance(w, 1, 3) for w in [*held, *rare, *unseen]), 1, rel_tol=1e-5)
    texts = [b"", b"a xb C  yd a", b"qd qd b", b"xd a a d"]
    for text, (n, known, _, score, rest) in zip(texts, scorer.score(texts), strict=True):
        words = [*text.lower().split(), b" "]
        before = [0, 0, *map(symbol, words)]
        want = sum(math.log10(chance(w, before[i + 1], before[i] if before[i + 1] else 0)) for i, w in enumerate(words))
        assert math.isclose(score + sum(math.log10(rare.get(w, 0) + 0.5) for w in rest), want, rel_tol=1e-4)
        assert (n, known, rest) == (len(words), sum(w in held for w in words), [w for w in words if w not in held])


def test_archive_round_trip(spark, scratch):
    shared = "<p>" + "x\r\n\r\nWARC/1.1\r\n" * 20  # payload that looks like a record's end
    rows = [(4, "http://a/1", shared), (2, None, shared), (9, "http://a/\r\n2", shared), (5, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", "é" * 100_000), (None, "u", shared), (4, "http://a/1", shared)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, os.path.join(scratch, "archive"))
    read = warc.read_archive(spark, os.path.join(scratch, "archive")).cache()
    found = {r.page_id: r for r in warc.resolve_revisits(read).collect()}
    assert read.count() == len(rows)
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = key in (4, 9)
        assert (found[key].record_type, found[key].refers_to) == (("revisit", 2) if again else ("response", None))
        assert again or bytes(found[key].payload) == payload
    warc.write_archive(pages.limit(0), os.path.join(scratch, "empty"))


def test_token_totals_follow_changes(spark, scratch):
    path, schema = os.path.join(scratch, "totals"), "doc_id long, source string, lang string, n_tokens long"
    apply = lambda name, rows: token_totals.apply_batch(spark, path, name, spark.createDataFrame(rows, schema), "t@1")
    totals = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals.read_totals(spark, path).collect()}
    assert apply("first", [(1, "a", "en", 10), (2, "a", "en", 5), (2, "a", "en", 5), (3, "b", None, 7), (None, "a", "en", 1), (None, "a", "en", 1)])
    assert totals() == {("a", "en"): (4, 17), ("b", None): (1, 7)}
    assert apply("second", [(1, "b", None, 12), (2, "a", "en", None), (9, "c", "en", None), (4, "a", "en", 0)])
    want = {("a", "en"): (3, 2), ("b", None): (2, 19)}
    assert totals() == want
    assert not apply("second", [(1, "z", "z", 99)]) and totals() == want
    # A batch that was cut short before its commit leaves rows that don't count.
    lost = spark.createDataFrame([("a", "en", "t@1", 1, 1)], "source string, lang string, tokenizer string, documents long, tokens long")
    lost.write.parquet(f"{path}/totals/attempt=lost")
    assert totals() == want


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(-50, 50, (400, 6))
    x[100:250] = x[7]  # a large group of equal vectors
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (None, [1] * 6)], "vec_id long, vector array<long>")
    found = nearest.nearest_vectors(frame, frame.vec_id % 20 == 0, 7).collect()
    want = set()
    for q in range(0, 400, 20):
        order = sorted((-int(x[q] @ x[i]), i) for i in range(400) if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert {tuple(r) for r in found} == want
    few = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, nearest.nearest_vectors(few, few.vec_id == 0).collect())) == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert nearest.nearest_vectors(few.limit(0), few.vec_id == 0).count() == 0
    again = spark.createDataFrame([(0, [1]), (0, [1]), (1, [3]), (1, [2]), (2, [1])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, nearest.nearest_vectors(again, again.vec_id == 0).collect())) == [(0, 1, 1, 2), (0, 2, 2, 1)]


def test_url_rules_reach_aliases(spark):
    pages = [(1, "http://a.net/x"), (2, "https://www.A.net/x/?utm_source=1#t"), (3, "HTTP://B.com/de/1"), (4, None), (5, "http://c.org"),
             (6, "http://d.net/y"), (7, "http://c.org/p?q"), (8, "no host"), (9, "http://xorg/"), (10, "http://e.net"), (3, "HTTP://B.com/de/1")]
    links = [("http://a.net/x", "http://b.com/de/1"), ("http://d.net/y", "http://c.org/p?q"), ("http://d.net/y", "http://b.com/de/2"), (None, "x")]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                 spark.createDataFrame(links, "source string, target string")).collect()
    assert len(found) == len(pages)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        1: ("a.net", "/x", None, "block"), 2: ("www.a.net", "/x/", None, "block"), 3: ("b.com", "/de/1", "com/de/", "block"),
        4: ("", "", None, "allow"), 5: ("c.org", "", None, "allow"), 6: ("d.net", "/y", None, "allow"),
        7: ("c.org", "/p", "org/", "allow"), 8: ("", "", None, "allow"), 9: ("xorg", "/", None, "allow"), 10: ("e.net", "", None, "allow")}


def test_links_in_pages(spark):
    html = """<link rel='stylesheet' href="/s"><link rel="canonical" href="/z?a=1&amp;b=2"><META http-equiv=refresh content="0; URL=//q.com/">"""
    pages = spark.createDataFrame([("http://a.net/x", html), ("u", None), (None, html)], "url string, html string")
    assert {tuple(r) for r in url_rules.page_links(pages).where("source is not null").collect()} == {
        ("http://a.net/x", "http://a.net/z?a=1&b=2"), ("http://a.net/x", "http://q.com/")}


def test_relative_links_lead_to_the_pages_own_host(spark):
    page = "http://a.com/x/y.html?q=1"
    want = {"index.html": "http://a.com/x/index.html", "../z": "http://a.com/z", "../../../z/./": "http://a.com/z/",
            "?p=2": "http://a.com/x/y.html?p=2", "login?next=http://b.com/": "http://a.com/x/login?next=http://b.com/",
            "/r?u=http://b.com/../": "http://a.com/r?u=http://b.com/../", "//c.org/d": "http://c.org/d", "https://d.org/e": "https://d.org/e",
            "#top": page + "#top", "mailto:x@b.com": None}
    pages = spark.createDataFrame([(page, f'<link rel="canonical" href="{t}">') for t in want] + [("http://a.com", '<link rel=canonical href="w">')],
                                  "url string, html string")
    found = [r.target for r in url_rules.page_links(pages).collect()]
    assert sorted(found) == sorted([x for x in want.values() if x] + ["http://a.com/w"])


def test_mix_stays_within_a_block_of_its_weights(spark):
    rows = [(i, "abc"[min(i % 10 // 4, 2)], "x" * 10, "clash") for i in range(3000)]
    rows += [(9000, None, None, "clash"), (9001, "a", "y" * 500, "clash"), (5, "b", "x" * 10, "clash"), (None, "a", "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, part string")
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    mixed = mixing.interleave_sources(docs, weights, block_chars=10, cycle_slots=10).collect()
    assert Counter((r.doc_id, r.source, r.text, r.part) for r in mixed) == Counter(rows)
    assert all(r.mix_slot is None for r in mixed if r.source is None)
    order = sorted((r for r in mixed if r.mix_slot is not None), key=lambda r: (r.mix_slot, r.mix_place))
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in order)
    done = Counter()
    slots = {r.mix_slot: r.source for r in order if r.text and r.text[0] == "x"}
    for slot in range(400):
        done[slots.get(slot, "a")] += 1  # slots that the long text takes up belong to its source
        assert all(abs(done[s] - w * (slot + 1)) < 1 for s, w in weights.items())
    assert mixing.interleave_sources(docs.limit(0)).count() == 0


def test_mix_keeps_weights_that_fit_no_short_cycle(spark):
    thirds = {"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}
    many = {"big": 0.5, **{f"small{i:04}": 0.5 / 600 for i in range(600)}}
    for weights, blocks in ((thirds, dict.fromkeys(thirds, 1200)), (many, {s: 700 if s == "big" else 1 for s in many})):
        rows = [(s, weights[s], n) for s, n in blocks.items()]
        slots = mixing.schedule_blocks(spark.createDataFrame(rows, "source string, weight double, blocks long")).collect()
        assert Counter(r.source for r in slots) == blocks and len({r.slot for r in slots}) == len(slots)
        for r in slots:
            assert r.block / weights[r.source] - 1 < r.slot < (r.block + 1) / weights[r.source] + 1e-6
    # In a mix of texts, too, the large source has half of the first slots.
    texts = spark.createDataFrame([(i, "big", "x" * 10) for i in range(400)] + [(i, s, "x" * 10) for i, s in enumerate(many) if i],
                                  "doc_id long, source string, text string")
    mixed = mixing.interleave_sources(texts, many, block_chars=10).where("mix_slot < 600").collect()
    assert abs(sum(r.source == "big" for r in mixed) - 300) <= 1


def test_pipeline_stages_keep_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns[:len(docs.columns)] == docs.columns
    ids = [r.doc_id for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and docs.count() * 0.6 < len(ids) < docs.count()
