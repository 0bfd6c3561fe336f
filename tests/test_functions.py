"""Column functions and generic operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType, ShortType, StringType

from cepdim.functions.text import field_count, fold, is_int_text, is_well_formed_code, street_label
from cepdim.functions.token import street_token, token_function
from cepdim.operators.relational import distinct_rows, exclude_covered, keep_top_rank
from cepdim.sources.tables import conform_types

# A salt made up for the tests.
SALT = "fixture-salt"

# Token vectors for the test salt: (text, token).
VECTORS = [
    ("Rua Augusta", "240+v5/UUU3xZFFSyMJ1"),
    ("Praça da Sé", "/2mRJxKfka6cVE/Oo0Iv"),
    (" ", "vHYXZpq+00saJAZHpVx0"),
    ('Rua "A", 1', "3nlMuBK0ADHH7Ae6mcTx"),
    ("Rua A, 1", "NNzfxrRI688qVjBHbNej"),
    ("x" * 64, "GgIvO1OLFYw4Cs4yFMhz"),
    ("x" * 65, "zsLU6scRph94hZgBo0ll"),
    ("ç" * 33, "UzP/kDDEOs5inUMm32hA"),
]


def test_token_vectors_python():
    token = token_function(SALT)
    for text, expected in VECTORS:
        assert token(text) == expected
    assert token("") is None and token(None) is None


def test_token_vectors_spark(spark):
    rows = VECTORS + [("", None), (None, None)]
    df = spark.createDataFrame(rows * 3, "v string, expected string").repartition(4)
    got = df.select("expected", street_token("v", SALT).alias("t")).collect()
    assert all(r["t"] == r["expected"] for r in got)


def test_token_requires_salt(spark):
    for salt in (None, ""):
        with pytest.raises(ValueError):
            street_token("v", salt)


def test_label_fold_and_counts(spark):
    df = spark.createDataFrame(
        [("Rua", "A"), (None, "A"), ("Rua", None), (None, None)], "k string, n string"
    )
    labels = [r[0] for r in df.select(street_label("k", "n")).collect()]
    assert labels == ["Rua A", " A", "Rua ", " "]
    one = spark.createDataFrame([("Sé  ",)], "v string")
    assert one.select(fold("v")).first()[0] == "sé"
    lines = spark.createDataFrame([("",), ("a;b",), (";;;;;;;",)], "l string")
    assert [r[0] for r in lines.select(field_count("l")).collect()] == [1, 2, 8]


def test_code_and_int_checks(spark):
    codes = ["01234567", "01234-567", "1234567", " 1234567", "", "０1234567", "123456789"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(is_well_formed_code("c")).collect()]
    assert got == [True, False, False, False, False, False, False]
    ints = ["12", "-3", "+4", "", " 5", "2147483647", "2147483648", "x"]
    df = spark.createDataFrame([(v,) for v in ints], "v string")
    got = [r[0] for r in df.select(F.coalesce(is_int_text("v"), F.lit(False))).collect()]
    assert got == [True, True, True, False, False, True, False, False]


def test_folded_distinct_keeps_first_bytewise(spark):
    df = spark.createDataFrame(
        [("Rua Bela", 1), ("RUA BELA ", 1), ("rua bela", 1), ("Rua Bela", 2), (None, 1), (None, 1)],
        "s string, i int",
    )
    got = Counter(tuple(r) for r in distinct_rows(df, "folded").collect())
    assert got == Counter({("RUA BELA ", 1): 1, ("Rua Bela", 2): 1, (None, 1): 1})
    exact = Counter(tuple(r) for r in distinct_rows(df, "exact").collect())
    assert len(exact) == 5


def test_exclude_covered_null_keys(spark):
    left = spark.createDataFrame([("a",), ("B ",), (None,), ("c",)], "cep string")
    right = spark.createDataFrame([("A",), ("b",), (None,)], "cep string")
    folded = sorted(r[0] or "" for r in exclude_covered(left, right).collect())
    assert folded == ["", "c"]
    exact = sorted(r[0] or "" for r in exclude_covered(left, right, compare="exact").collect())
    assert exact == ["", "B ", "a", "c"]


def _brute_rank_one(rows, descending):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = Counter()
    for members in groups.values():
        values = [m[1] for m in members]
        present = [v for v in values if v is not None]
        if descending:
            best = max(present) if present else None
        else:
            best = None if None in values else min(values)
        out.update(m for m in members if m[1] == best)
    return out


@pytest.mark.parametrize("descending", [True, False])
def test_keep_top_rank_matches_brute_force(spark, descending):
    rnd = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(300):
        key = rnd.choice(["a", "b", "c", None])
        when = None if rnd.random() < 0.1 else base + dt.timedelta(days=rnd.randint(0, 5))
        rows.append((key, when, i % 7))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = Counter(tuple(r) for r in keep_top_rank(df, ["k"], ["t"], descending).collect())
    assert got == _brute_rank_one(rows, descending)


def test_conform_types(spark):
    schema = StructType(
        [
            StructField("small", ShortType()),
            StructField("money", DecimalType(10, 2)),
            StructField("text", StringType()),
        ]
    )
    from decimal import Decimal

    df = spark.createDataFrame([(7, Decimal("1.50"), "x" * 255), (None, None, None)], schema)
    out = conform_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string"] * 3
    assert out.collect()[0][:2] == ("7", "1.50")
    long = spark.createDataFrame([("x" * 256,)], "text string")
    with pytest.raises(Exception):
        conform_types(long).collect()


def test_read_table_csv_keeps_codes_as_text(spark, workdir):
    import os

    from cepdim.sources.tables import read_table

    folder = os.path.join(workdir, "log_cpc")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("7;SP;1;Caixa;Rua X;01234567\n8;SP;2;Caixa;;00000001\n")
    df = read_table(spark, workdir, "log_cpc", fmt="csv", options={"sep": ";"})
    assert [r["cep"] for r in df.orderBy("cpc_nu").collect()] == ["01234567", "00000001"]
    assert df.schema["cpc_nu"].dataType.simpleString() == "bigint"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_small_decimals_are_staged_without_exponent(spark, ansi):
    from decimal import Decimal

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = ["0.00000001", "-0.00000012", "0", "12.5", "-3.00000001"]
        df = spark.createDataFrame([(Decimal(v),) for v in values], "d decimal(18,8)")
        assert [r[0] for r in conform_types(df).collect()] == [
            "0.00000001",
            "-0.00000012",
            "0.00000000",
            "12.50000000",
            "-3.00000001",
        ]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
