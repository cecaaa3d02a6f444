"""Quotients are rounded exactly, however wide, or fail the job."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import ratio


def _frame(spark, rows, num, den):
    return spark.createDataFrame(rows, T.StructType([T.StructField("n", T.DecimalType(*num)),
                                                     T.StructField("d", T.DecimalType(*den))]))


@pytest.mark.parametrize("num, den, places, precision, by", [
    ((38, 2), (38, 2), 2, 38, 100), ((18, 4), (18, 4), 2, 38, 100), ((28, 4), (20, 0), 9, 22, 1), ((20, 0), (20, 0), 0, 38, 1)])
def test_equals_exact_division(spark, num, den, places, precision, by):
    rnd = random.Random(places)
    some = lambda digits, scale: Decimal(rnd.randrange(10 ** rnd.randint(1, digits))).scaleb(-scale) * rnd.choice([1, -1])
    with localcontext(Context(prec=90, rounding=ROUND_HALF_UP)):
        want = []
        while len(want) < 1500:
            n, d = some(min(num[0], 30), num[1]), some(16, den[1])
            if d and rnd.random() < 0.5:  # ties, and their nearest neighbours
                n = ((2 * rnd.randrange(10 ** 6) + 1) * d / 2 / by).scaleb(-places).quantize(Decimal(1).scaleb(-num[1]))
                n += rnd.choice([0, 1, -1]) * Decimal(1).scaleb(-num[1])
            if d and abs(n) < Decimal(10) ** (num[0] - num[1]) and abs(n * by / d) < Decimal(10) ** (precision - places - 1):
                want.append((n, d, (n * by / d).quantize(Decimal(1).scaleb(-places))))
    want += [(None, Decimal(1), None), (Decimal(1), None, None), (Decimal(1), Decimal(0), None)]
    got = _frame(spark, [w[:2] for w in want], num, den).select("n", "d", ratio(F.col("n"), F.col("d"), places, precision, by))
    assert [tuple(r) for r in got.collect()] == want


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_too_large_a_quotient_fails(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = _frame(spark, [(Decimal("99000000000000"), Decimal("0.01"))], (38, 2), (38, 2))
        assert df.select(ratio(F.col("n"), F.col("d"), 2, scale_by=100)).first()[0] == Decimal("990000000000000000.00")
        with pytest.raises(Exception):
            df.select(ratio(F.col("n"), F.col("d"), 2, precision=12)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
