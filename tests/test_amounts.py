"""Tests for exact amount arithmetic, using Python's arbitrary-precision integers as the reference."""

from decimal import Context, Decimal
from itertools import product

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import make_df
from tokenwharf.functions.amounts import (
    AMOUNT_SCHEMA,
    format_amount,
    is_above_zero,
    is_amount,
    negate_amount,
    scale_amount,
    sum_amounts,
    to_amount,
)
from tokenwharf.schemas import INT64, TEXT, build_schema

EDGE_DIGITS = (1, 25, 26, 27, 35, 36, 37, 38, 51, 52, 53, 77)
NEAR_POWERS = [10**digits + offset for digits in EDGE_DIGITS for offset in (-1, 0, 1)]
MAGNITUDES = st.one_of(
    st.integers(0, 10**78 - 1), st.sampled_from([0, 10**78 - 1, *NEAR_POWERS])
)
SIGNED_AMOUNTS = st.builds(
    lambda sign, magnitude: sign * magnitude, st.sampled_from([1, -1]), MAGNITUDES
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(SIGNED_AMOUNTS, min_size=1, max_size=6), min_size=20, max_size=40)
)
@example(
    [
        [first, sign * second]
        for first in NEAR_POWERS
        for second in NEAR_POWERS
        for sign in (1, -1)
    ]
)
@example(
    [
        [10**78 - 1] * 500,
        [1 - 10**78] * 500,
        [10**60, -(10**60)],
        [10**52, 1 - 10**52, -1],
    ]
)
def test_signed_sums_are_exact(spark, groups):
    rows = [
        {"group": group_id, "digits": str(abs(addend)), "sign": -1 if addend < 0 else 1}
        for group_id, addends in enumerate(groups)
        for addend in addends
    ]
    sums_df = (
        make_df(spark, build_schema(group=INT64, digits=TEXT, sign=INT64), rows)
        .withColumn("size", to_amount(F.col("digits")))
        .withColumn(
            "amount",
            F.when(F.col("sign") < 0, negate_amount(F.col("size"))).otherwise(
                F.col("size")
            ),
        )
        .groupBy("group")
        .agg(sum_amounts(F.col("amount")).alias("total"))
    )
    results = sorted(
        sums_df.select(
            "group", format_amount(sums_df.total), is_above_zero(sums_df.total)
        ).collect()
    )
    assert results == [
        (group_id, str(sum(addends)), sum(addends) > 0)
        for group_id, addends in enumerate(groups)
    ]


def test_limb_sums_of_up_to_37_digits_stay_exact(spark):
    magnitudes = [int(("1234567891" * 4)[:digits]) for digits in (34, 35, 36, 37)]
    limb_triples = list(
        product([0, *magnitudes, *(-magnitude for magnitude in magnitudes)], repeat=3)
    )
    sums_df = spark.createDataFrame(
        [(tuple(map(Decimal, limbs)),) for limbs in limb_triples],
        build_schema(total=AMOUNT_SCHEMA),
    )
    totals = [
        high * 10**52 + middle * 10**26 + low for high, middle, low in limb_triples
    ]
    result_df = sums_df.select(
        format_amount(sums_df.total),
        format_amount(negate_amount(sums_df.total)),
        is_above_zero(sums_df.total),
    )
    assert result_df.collect() == [
        (str(total), str(-total), total > 0) for total in totals
    ]


def test_is_amount_accepts_only_up_to_78_ascii_digits(spark):
    valid = ["0", "000731", "9" * 78]
    invalid = [None, "", "9" * 79, "1e18", "-250", "+1", " 4200", "42\n", "1.0", "１２"]
    df = make_df(
        spark, build_schema(value=TEXT), [{"value": text} for text in valid + invalid]
    )
    assert [row.value for row in df.filter(is_amount(df.value)).collect()] == valid


def test_scaling_preserves_precision(spark):
    context = Context(prec=400)
    amounts = ["0", "000", "5", "10", "1500", "000731", "1" + "0" * 77, "9" * 78]
    expected = {
        (value, decimals): format(
            Decimal(value).scaleb(-int(decimals), context).normalize(context), "f"
        )
        for value in amounts
        for decimals in ["0", "1", "2", "003", "4", "18", "77", "78", "255"]
    }
    expected |= {
        ("5", decimals): None
        for decimals in [None, "", "256", "0018", "18.0", "-1", " 1", "1\n", "9" * 30]
    }
    expected |= {(value, "2"): None for value in [None, "", "-5", "5 ", "1" * 79]}
    df = make_df(
        spark,
        build_schema(value=TEXT, decimals=TEXT),
        [{"value": v, "decimals": d} for v, d in expected],
    )
    scaled_rows = df.select(
        "value", "decimals", scale_amount(df.value, df.decimals)
    ).collect()
    assert {
        (value, decimals): amount for value, decimals, amount in scaled_rows
    } == expected
