"""Street changes: hand-worked rows, all made up for the tests."""

from __future__ import annotations

from datetime import datetime

from cepdim.plans import changes, past_exports
from cepdim.schemas import DIMENSION_SCHEMA, SOURCE_SCHEMAS, STREET_CHANGES_SCHEMA


def street(nu, name, cep, day):
    return (nu, "SP", 1, 2, None, "Rua", name, None, None, cep, "S", datetime(2026, 1, day))


def tables(spark):
    old = [street(1, "A", "01", 1), street(1, "A", "01", 1), street(2, "B", "02", 1)]
    moved = [
        (5, 2, "UPD", *street(1, "A2", "01", 5)),
        (7, 1, "DEL", 1, *[None] * 10, datetime(2026, 1, 7)),
        (9, 3, "INS", *street(1, "A3", "09", 9)),
        (9, 3, "INS", *street(1, "A3", "09", 9)),
        (6, 3, "INS", *street(3, "C", "03", 6)),
        (8, 3, "DEL", 3, *[None] * 10, datetime(2026, 1, 8)),
    ]
    return (
        spark.createDataFrame(old, SOURCE_SCHEMAS["log_logradouro"]),
        spark.createDataFrame(moved, STREET_CHANGES_SCHEMA),
    )


def test_latest_change_decides(spark):
    rows = changes.current_streets(*tables(spark)).select("log_nu", "log_no", "cep").collect()
    assert sorted(map(tuple, rows)) == [(1, "A3", "09"), (2, "B", "02")]


def test_history_numbers_states_and_skips_withdrawals(spark):
    rows = changes.street_history(*tables(spark)).select(
        "log_nu", "version", "log_no", "valid_from", "valid_to"
    )
    def day(n):
        return datetime(2026, 1, n)

    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == [
        (1, 1, "A", day(1), day(5)),
        (1, 2, "A2", day(5), day(7)),
        (1, 3, "A3", day(9), None),
        (2, 1, "B", day(1), None),
        (3, 1, "C", day(6), day(8)),
    ]


def test_recoded_addresses(spark):
    def dim(*rows):
        full = [(c, "BRA", uf, 1, "City", None, rua, None) for c, uf, rua in rows]
        return spark.createDataFrame(full, DIMENSION_SCHEMA)

    old = dim(("01 ", "sp", "RUA A"), ("02", "SP", "Rua B"), ("03", "SP", "Rua C"), (None, "SP", "x"))
    new = dim(("11", "SP", "Rua A "), ("10", "SP", "Rua A "), ("02", "SP", "Rua B"), ("12", "SP", "Rua B"))
    rows = changes.recoded_addresses(old, new).collect()
    assert [tuple(r) for r in rows] == [("01", "SP", 1, None, "Rua A ", ["10", "11"])]


def test_successors_are_followed_to_a_code_in_use(spark):
    # One street goes through 21 codes; another has the fifth; a third loses its code for good.
    moves = [(n, 1, "UPD", *street(1, "A", f"{n:02d}", 1)) for n in range(2, 22)]
    moves += [(30, 1, "DEL", 3, *[None] * 10, datetime(2026, 1, 7))]
    streets = [street(1, "A", "01", 1), street(2, "B", "05", 1), street(3, "C", "90", 1)]
    rows = changes.retired_code_successors(
        spark.createDataFrame(streets, SOURCE_SCHEMAS["log_logradouro"]),
        spark.createDataFrame(moves, STREET_CHANGES_SCHEMA),
    )
    got = {r.old_code: (r.final_code, r.moves) for r in rows.collect()}
    expected = {f"{n:02d}": ("05", 5 - n) for n in range(1, 5)}
    expected |= {f"{n:02d}": ("21", 21 - n) for n in range(6, 21)}
    assert got == expected | {"90": (None, 0)}


def test_past_exports_by_the_streets_of_their_month(spark):
    mark = "\ufeff"
    lines = [
        (1, "exportacao_2026-01/a.csv", f"{mark}01;BRA;SP;1;C;B;rua a ;t"),  # right then, renamed since
        (2, "exportacao_2026-01/a.csv", f"{mark}01;BRA;SP;1;C;B;Rua A;t"),  # no such code: not the first line
        (3, "exportacao_2025-12/a.csv", "01;BRA;SP;1;C;B;Rua A;t"),  # the street came later
        (4, "exportacao_2026-01/b.csv", "02;BRA;SP;1;C;B;Rua X;t"),  # never right, code known
        (5, "exportacao_2026-01/b.csv", "01;BRA;SP;1;C;B;Rua A3;t"),  # that street has another code now
        (6, "exportacao_2026-01/b.csv", "09;BRA;SP;1;C;B;Rua A3;t"),  # right both times
        (7, "exportacao_2026-01/b.csv", "09;BRA;SP;1;C;B;;t"),  # names no street
        (8, "other/b.csv", "09;BRA;SP;1;C;B;Rua A3;t"),
        (9, "exportacao_2026-01/b.csv", "09;BRA;SP;1;C;B;Rua A3"),  # seven fields
    ]
    history = changes.street_history(*tables(spark))
    # Street 1 was "A" until 5 January; this state keeps its first name to the end of the month.
    extra = [(9, 1, "SP", 1, 2, "Rua", "A", "01", datetime(2026, 1, 1), datetime(2026, 2, 1))]
    history = history.union(spark.createDataFrame(extra, history.schema))
    exported = spark.createDataFrame(lines, "line_no bigint, file_name string, line string")
    rows = past_exports.audit_past_exports(exported, history).collect()
    assert {r.line_no: tuple(r)[1:] for r in rows} == {
        1: (True, True, False),
        2: (False, False, False),
        3: (False, False, False),
        4: (True, False, False),
        5: (True, False, False),
        6: (True, True, True),
    }
