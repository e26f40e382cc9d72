from decimal import Decimal, localcontext

import pytest

from playcf.operators.quality import llr_score
from playcf.sources.schemas import LLR_COUNTS

# 2x2 counts with G-squared from the textbook form 2 * sum(observed * ln(observed / expected)).
CASES = [
    (1, 0, 0, 1, 2.772589, 0.734930),
    (10, 0, 0, 10, 27.725887, 0.965188),
    (5, 5, 5, 5, 0.0, 0.0),
    (9, 1, 1, 9, 14.722568, 0.936397),
    (1, 9, 9, 1, 14.722568, 0.936397),
    (100, 1000, 1000, 100000, 265.013064, 0.996241),
]


def test_g_squared_matches_textbook_values(spark):
    rows = [(i, *c[:4]) for i, c in enumerate(CASES)]
    got = {r["pair_id"]: r for r in llr_score(spark.createDataFrame(rows, LLR_COUNTS)).collect()}
    for i, c in enumerate(CASES):
        assert got[i]["g2"] == pytest.approx(c[4], abs=1e-6)
        assert got[i]["similar"] == pytest.approx(c[5], abs=1e-6)


def test_null_negative_and_zero_counts(spark):
    rows = [(1, None, 1, 1, 1), (2, 1, -1, 1, 1), (3, 0, 0, 0, 0), (4, 3, 0, 0, 10**12)]
    got = {r["pair_id"]: (r["g2"], r["similar"]) for r in llr_score(spark.createDataFrame(rows, LLR_COUNTS)).collect()}
    assert got[1] == (None, None) and got[2] == (None, None)
    assert got[3] == (0.0, 0.0)
    assert got[4][0] > 0


def exact_g_squared(k11, k12, k21, k22):
    """The textbook form in 60 digits."""
    with localcontext() as context:
        context.prec = 60
        a, b, c, d = map(Decimal, (k11, k12, k21, k22))
        cells = [(a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)]
        return float(2 * sum(k * (k * (a + b + c + d) / (row * column)).ln() for k, row, column in cells if k))


def test_small_values_among_large_counts(spark):
    cases = [(0, 3, 4, 706242526051), (1, 10**6, 10**6, 10**12), (7, 0, 0, 10**12), (10**9, 2, 3, 10**12), (2, 10**12, 10**12, 5)]
    rows = [(i, *c) for i, c in enumerate(cases)]
    got = {r["pair_id"]: r["g2"] for r in llr_score(spark.createDataFrame(rows, LLR_COUNTS)).collect()}
    for i, c in enumerate(cases):
        assert got[i] == pytest.approx(exact_g_squared(*c), rel=1e-6, abs=1e-14)
