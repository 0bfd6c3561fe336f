"""Code ranges, monthly code counts, renamed streets and column rules on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby

import pytest

from cepdim.plans import monthly, profile, regions, renamed
from cepdim.schemas import DIMENSION_SCHEMA
from cepdim.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import duckdb_over


def dimension(spark, rows):
    """Dimension rows from (code, city) or (code, city, street)."""
    full = [(r[0], "BRA", "SP", r[1], "City", None, r[2] if len(r) > 2 else None, None) for r in rows]
    return spark.createDataFrame(full, DIMENSION_SCHEMA)


@pytest.mark.parametrize("partitions", [1, 16])
def test_ranges_equal_one_pass_over_all_codes(spark, partitions):
    rng = random.Random(5)
    rows = []
    for sector in ("000", "010", "011", "012", "990"):
        for _ in range(60):
            rows.append((f"{sector}{rng.randrange(10**5):05d}", rng.choice([1, 1, 1, 2])))
    rows += [("01000000", 1), ("01000000", 2), ("0100000x", 3), ("01000001", None), (None, 1)]
    cities = {}
    for code, city in rows:
        if code and city and code.isdigit():
            cities.setdefault(code, set()).add(city)
    runs = groupby(sorted(cities), key=lambda c: min(cities[c]) if len(cities[c]) == 1 else None)
    expected = set()
    for city, codes in runs:
        codes = list(codes)
        if city is not None:
            expected.add((city, codes[0], codes[-1], len(codes)))
    spread = dimension(spark, rows).repartition(partitions)
    assert {tuple(r) for r in regions.city_code_ranges(spread).collect()} == expected


def test_ranges_of_nothing(spark):
    assert regions.city_code_ranges(dimension(spark, [("x", 1)])).collect() == []


def test_impact_adds_up(spark):
    old = dimension(spark, [("01000000", 1), ("01000001", 1), ("02000000", 2)])
    new = dimension(spark, [("01000000", 1), ("01000000", 3), ("11000000", 2), ("11000000", 2)])
    rows = {tuple(r) for r in regions.refresh_impact(old, new).collect()}
    assert rows == {
        ("total", "", None, 1, 2, 2),
        ("region", "0", None, 1, 1, 2),
        ("region", "1", None, 0, 1, 0),
        ("sector", "010", None, 1, 1, 1),
        ("sector", "020", None, 0, 0, 1),
        ("sector", "110", None, 0, 1, 0),
        ("city", "010", 1, 1, 0, 1),
        ("city", "010", 3, 0, 1, 0),
        ("city", "020", 2, 0, 0, 1),
        ("city", "110", 2, 0, 1, 0),
    }


def test_renamed_streets_by_name_or_code(spark):
    old = dimension(
        spark,
        [
            ("1", 1, "Rua Barao de Maua"),
            ("2", 1, "Rua Sete"),
            ("3", 1, "Rua Que Fica"),
            (None, 2, "Rua Barao de Maua"),
            ("5", 1, "A"),
        ],
    )
    new = dimension(
        spark,
        [
            ("9", 1, "Rua Barao de Mauá"),
            ("9", 1, "RUA BARAO DE MAUÁ "),
            ("2", 1, "Avenida Nova"),
            ("3", 1, "RUA QUE FICA "),
            (None, 3, "Rua Barao de Mauá"),
            ("7", 1, "a b"),
        ],
    )
    rows = renamed.renamed_streets(old, new).collect()
    got = {tuple(r)[:4]: round(r.similarity, 3) for r in rows}
    assert got == {
        (1, "Rua Barao de Maua", "RUA BARAO DE MAUÁ ", False): 0.875,
        (1, "Rua Sete", "Avenida Nova", True): 0.0,
    }


def test_few_pairs_of_a_large_city_are_compared(spark):
    # Names made up for the test: many share a rare trigram, few are alike.
    rng = random.Random(5)
    names = ["Rua " + "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(8)) for _ in range(800)]
    old = [(1, name) for name in names[:400]]
    new = [(1, name) for name in names[400:]] + [(1, name + "s") for name in names[:40]]
    gone, fresh = (spark.createDataFrame(rows, "cod_cidade int, rua string") for rows in (old, new))
    pairs = {(r.old_rua, r.new_rua) for r in renamed._candidates(gone, fresh, 0.7).collect()}
    grams = {name: {name.lower()[i : i + 3] for i in range(len(name) - 2)} for _, name in old + new}
    alike = {
        (a, b) for _, a in old for _, b in new if len(grams[a] & grams[b]) >= 0.7 * len(grams[a] | grams[b])
    }
    assert len(alike) >= 40 and alike <= pairs and len(pairs) < 2 * len(alike)


def test_column_rules(spark):
    rows = [("x", 1, "a"), ("x", 1, "a"), ("x", 2, None), ("y", 2, None), (None, 3, "b")]
    df = spark.createDataFrame(rows, "n string, id int, `of it` string")
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in profile.column_dependencies(df).collect()}
    assert got == {
        ("n", "id"): (4, 2, 1),
        ("n", "of it"): (4, 2, 1),
        ("id", "n"): (5, 3, 1),
        ("id", "of it"): (5, 3, 0),
        ("of it", "n"): (3, 2, 0),
        ("of it", "id"): (3, 2, 0),
        ("n,id", "of it"): (4, 3, 0),
        ("n,of it", "id"): (2, 1, 0),
        ("id,of it", "n"): (3, 2, 0),
    }


@pytest.mark.parametrize("bucket_rows", [8, 100, 50_000])
def test_column_rules_with_frequent_values(spark, bucket_rows):
    rng = random.Random(3)
    few, some = ["x", "y", None], [*range(12), None]
    rows = [("all", rng.choice(few), rng.choice(some), rng.choice([None, str(i // 2), "z"])) for i in range(600)]
    df = spark.createDataFrame(rows, "a string, b string, c int, d string")
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in profile.column_dependencies(df, bucket_rows).collect()}
    expected = {}
    for size in (1, 2):
        for d in combinations(range(4), size):
            for c in {*range(4)} - {*d}:
                values = {}
                for r in rows:
                    if all(r[i] is not None for i in d):
                        values.setdefault(tuple(r[i] for i in d), Counter())[r[c]] += 1
                n = sum(v.total() for v in values.values())
                broken = n - sum(max(v.values()) for v in values.values())
                expected[",".join("abcd"[i] for i in d), "abcd"[c]] = (n, len(values), broken)
    assert got == expected


def test_column_rules_do_not_copy_rows_per_rule(spark, capsys):
    df = spark.range(10).selectExpr(*[f"id AS c{i}" for i in range(8)])
    profile.column_dependencies(df).explain()
    # An Expand node copies every row once per set of columns.
    assert "Expand" not in capsys.readouterr().out


def test_yearly_codes_within_five_percent(spark, workdir):
    path = data_dir("sf0.01")
    table = f"{workdir}/months"
    changes = read_table(spark, path, "log_logradouro_delta")
    for rows in (read_table(spark, path, "log_logradouro"), changes, changes):
        monthly.count_months(rows, table)
    exact = duckdb_over(path).execute(
        """
        WITH touched AS (
          SELECT date_trunc('month', dt_atualizacao) AS m, cep FROM log_logradouro WHERE cep IS NOT NULL
          UNION
          SELECT date_trunc('month', dt_atualizacao), cep FROM log_logradouro_delta WHERE cep IS NOT NULL
        ),
        months AS (SELECT DISTINCT m FROM touched)
        SELECT strftime(a.m, '%Y-%m'), count(DISTINCT t.cep)
        FROM months a JOIN touched t ON t.m BETWEEN a.m - INTERVAL 11 MONTH AND a.m GROUP BY 1
        """
    ).fetchall()
    got = {r.month: r.codes for r in monthly.yearly_distinct_codes(spark, table).collect()}
    assert set(got) == {month for month, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= max(1, 0.05 * n), (month, got[month], n)
