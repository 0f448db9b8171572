"""Vector codes and whitening against plain computations on small made-up vectors."""

import numpy as np

from logweave.llm import characteristic, vector_codes, whitening


def _plain_codes(ids, x, parts=4, entries=256, rounds=4):
    """The same codebooks and codes by comparing every part with every entry."""
    x = np.array(x, np.int64)
    cut = x.reshape(len(x), parts, -1)
    books = cut[np.argsort(ids, kind="stable")[:entries]].copy()

    def assign():
        far = ((cut[:, None] - books[None]) ** 2).sum(axis=3)
        return far.argmin(axis=1), far.min(axis=1).sum(axis=1)

    for _ in range(rounds):
        nearest, _ = assign()
        for p in range(parts):
            for e in set(nearest[:, p]):
                books[e, p] = cut[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    nearest, errors = assign()
    return ["".join(f"{e:02x}" for e in row) for row in nearest], errors, books.swapaxes(0, 1)


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.integers(-400, 400, (30, 8))
    x = centres[draw.integers(0, 30, 1500)] + draw.integers(-9, 9, (1500, 8))
    x[200:700] = x[3]  # a third of all vectors are equal
    ids = draw.permutation(1500)
    frame = spark.createDataFrame([(int(i), v.tolist(), "clash") for i, v in zip(ids, x)] + [(9999, None, "clash")],
                                  "vec_id long, vector array<long>, row string").repartition(5)
    codes, books = vector_codes.compress_vectors(frame)
    want, errors, want_books = _plain_codes(ids, x)
    assert (books == want_books).all()
    assert codes.columns == ["vec_id", "row", "code", "error"]
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} == {(int(i), c, int(e)) for i, c, e in zip(ids, want, errors)}


def test_codes_of_odd_vectors(spark):
    rows = [(1, [5, 1]), (2, [7, 1]), (2, [7, 1]), (3, []), (None, [2 ** 26, 1]), (4, [5])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    codes, books = vector_codes.compress_vectors(frame)
    assert books.shape == (4, 6, 1)  # filled up to four components
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (2, 0), (2, 0), (3, 0), (4, 0)]
    for few in (frame.limit(0), frame.where("vec_id = 3")):
        assert vector_codes.compress_vectors(few)[0].count() == few.count()


def test_boxes_leave_the_nearest_entry():
    draw = np.random.default_rng(5)
    entries = draw.integers(-50, 50, (40, 3)).astype(float)
    for spread in (1, 5, 20):
        x = draw.integers(-50, 50, 3) + draw.integers(0, spread, (60, 3)).astype(float)
        chosen = np.flatnonzero(vector_codes.shortlists(x.min(axis=0)[None], x.max(axis=0)[None], entries)[0])
        far = ((x[:, None] - entries) ** 2).sum(axis=2)
        assert (vector_codes.nearest_entries(x, entries, chosen) == far.argmin(axis=1)).all()
        assert len(chosen) < 40


def test_hilbert_curve_visits_neighbours():
    for bits, width in ((3, 2), (2, 3)):
        cells = np.indices([1 << bits] * width).reshape(width, -1).T
        places = vector_codes.hilbert_order(cells, bits)
        assert len(set(places)) == len(cells)
        steps = np.diff(cells[sorted(range(len(cells)), key=places.__getitem__)], axis=0)
        assert (np.abs(steps).sum(axis=1) == 1).all()


def _whiten(spark, rows, **more):
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, total string")
    model = whitening.learn_whitening(frame, **more)
    return model, whitening.whiten_vectors(frame, model)


def test_whitening_equals_plain_covariance(spark):
    draw = np.random.default_rng(6)
    x = draw.integers(-300, 300, (400, 7)) @ draw.integers(-3, 4, (7, 7)) + 100_000
    model, white = _whiten(spark, [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(None, None, None)], components=4)
    moved = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(moved.T @ moved / 400)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert np.allclose(model.explained, values / np.trace(moved.T @ moved / 400), rtol=1e-10)
    assert white.columns == ["vec_id", "total", "vector", "whitened", "deviation"]
    rows = {r.vec_id: r for r in white.collect()}
    assert rows[None].whitened is None and rows[None].deviation is None
    found = np.array([rows[i].whitened for i in range(400)])
    want = moved @ directions / np.sqrt(values)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    exact = [sum((400 * a - int(s)) ** 2 for a, s in zip(map(int, v), x.sum(axis=0))) for v in x]
    assert [int(rows[i].deviation) for i in range(400)] == exact
    assert whitening.identity_error(white.where("vec_id IS NOT NULL"), 4) < 1e-9


def test_whitening_of_odd_vectors(spark):
    # Two directions of equal variance, one without any, a short vector and components too great for floats.
    rows = [(i, [2 ** 40 * a, 2 ** 40 * b, 7], None) for i, (a, b) in enumerate([(1, 0), (-1, 0), (0, 1), (0, -1)])]
    model, white = _whiten(spark, rows)
    assert np.allclose(model.explained, [0.5, 0.5]) and np.allclose(model.directions @ model.directions.T, np.eye(2))
    assert {int(r.deviation) for r in white.collect()} == {16 * 2 ** 80}
    assert whitening.identity_error(white, 2) < 1e-12
    for same in ([], [(1, [3, 4], "x")] * 3, [(1, [], None)]):
        model, white = _whiten(spark, same)
        assert len(model.roots) == 0 and [r.whitened for r in white.collect()] == [[]] * len(same)
    model, _ = _whiten(spark, [(1, [3], None), (2, [3, 2], None)])
    assert np.allclose(model.directions, [[0, 1]]) or np.allclose(model.directions, [[0, -1]])


def test_characteristic_polynomial_is_exact(spark):
    assert characteristic.characteristic_polynomial(spark, [[2, 1, 0], [1, 2, 0], [0, 0, 10 ** 30]]) == [
        -3 * 10 ** 30, 4 * 10 ** 30 + 3, -10 ** 30 - 4, 1]
    cube = [-8, 12, -6, 1]  # (x - 2) ** 3
    assert characteristic.roots_above(cube, 1, 0) == 3 and characteristic.roots_above(cube, 5, 1) == 0
    assert [round(float(x), 12) for x in characteristic.largest_roots([0, 0, -8, 12, -6, 1], 9)] == [2, 2, 2]
