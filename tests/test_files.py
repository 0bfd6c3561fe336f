"""';' files: legacy export bytes and law, quoted round trip, whole-file loads."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cepdim import jobs
from cepdim.schemas import DIMENSION_COLUMNS, DIMENSION_SCHEMA
from cepdim.sources import delimited
from tests.conftest import data_dir

# A salt made up for the tests.
SALT = "fixture-salt"

# Rows made up for the test, with every awkward value the layouts meet.
AWKWARD = [
    ("00000001", "BRA", "SP", 1, "São Paulo", "Sé", "Rua A", "tok1"),
    ("00000002", "BRA", "SP", None, "Cidade; Sul", None, "Rua B", "tok2"),
    ("00000003", "BRA", "SP", 3, "Linha\r\nquebrada", "", ' "x" ', None),
    ("00000004", "BRA", "SP", -4, "Só\rCR", "Só\nLF", "", '""'),
    ("00000001", "BRA", "SP", 1, "São Paulo", "Sé", "Rua A", "tok1"),
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_legacy_export_bytes_and_law(spark, workdir):
    built = jobs.build_postal_dimension(spark, data_dir("sf0.001"), SALT)
    extra = spark.createDataFrame(AWKWARD, DIMENSION_SCHEMA)
    data = built.unionByName(extra)
    folder, quarantine = os.path.join(workdir, "out"), os.path.join(workdir, "q")
    delimited.write_legacy(data, folder, quarantine)
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{folder}/part-*")))
    assert not raw.startswith(b"\xef\xbb\xbf")
    assert raw.count(b"\n") == raw.count(b"\r\n")
    raw.decode("utf-8")
    back = rows(delimited.split_legacy(delimited.read_legacy(spark, folder)))
    refused = spark.read.parquet(quarantine)
    reasons = {tuple(r[c] for c in DIMENSION_COLUMNS): r["reason"] for r in refused.collect()}
    assert reasons[AWKWARD[1]] == "delimiter"
    assert reasons[AWKWARD[2]] == "line_break" and reasons[AWKWARD[3]] == "line_break"
    classified = delimited.classify_legacy(data)
    exportable = classified.where(F.col("reason").isNull()).select(
        *[F.nullif(F.col(c), F.lit("")) if c != "cod_cidade" else F.col(c) for c in DIMENSION_COLUMNS]
    )
    assert back == rows(exportable)
    assert rows(refused.select(*DIMENSION_COLUMNS)) == rows(
        classified.where(F.col("reason").isNotNull()).select(*DIMENSION_COLUMNS)
    )
    assert sum(back.values()) + refused.count() == data.count()


def test_export_refuses_foreign_folder(spark, workdir):
    folder = os.path.join(workdir, "mine")
    os.makedirs(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("keep me")
    df = spark.createDataFrame(AWKWARD[:1], DIMENSION_SCHEMA)
    with pytest.raises(FileExistsError):
        delimited.write_legacy(df, folder, os.path.join(workdir, "q"))
    assert open(os.path.join(folder, "notes.txt")).read() == "keep me"


def test_quoted_round_trip(spark, workdir):
    df = spark.createDataFrame(AWKWARD, DIMENSION_SCHEMA).unionByName(
        jobs.build_postal_dimension(spark, data_dir("odd"), SALT)
    )
    folder = os.path.join(workdir, "dump")
    delimited.write_quoted(df, folder)
    assert rows(delimited.read_quoted(spark, folder)) == rows(df)
    assert rows(delimited.quoted_records(delimited.read_quoted(spark, folder))) == rows(
        delimited.quoted_records(df)
    )


def test_files_load_or_quarantine_whole(spark):
    bom = "﻿"
    # Lines made up for the test: file a is good (with a byte-order mark),
    # b has a short line, c a non-numeric city id, d a city id beyond INT.
    lines = [
        (1, "a", bom + "00000001;BRA;SP;1;A;B;Rua;t"),
        (2, "a", "00000002;BRA;SP;;A;;Rua;"),
        (3, "b", "00000003;BRA;SP;1;A;B;Rua;t"),
        (4, "b", "00000004;BRA;SP;1;A;B"),
        (5, "c", "00000005;BRA;SP;x1;A;B;Rua;t"),
        (6, "d", "00000006;BRA;SP;99999999999;A;B;Rua;t"),
        (7, "e", "00000007;BRA;SP;+7;A;B;Rua;t"),
        (8, "e", ""),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, file_name string, line string")
    loaded, quarantined = delimited.parse_files(df)
    got = {r["line_no"]: tuple(r)[2:] for r in loaded.collect()}
    assert got == {
        1: ("00000001", "BRA", "SP", 1, "A", "B", "Rua", "t"),
        2: ("00000002", "BRA", "SP", None, "A", None, "Rua", None),
    }
    assert sorted(r["line_no"] for r in quarantined.collect()) == [3, 4, 5, 6, 7, 8]


def test_read_delimited_layouts(spark, workdir):
    df = spark.createDataFrame(AWKWARD, DIMENSION_SCHEMA)
    quoted = os.path.join(workdir, "q")
    delimited.write_delimited(df, quoted, dialect="quoted")
    assert rows(delimited.read_delimited(spark, quoted, dialect="quoted")) == rows(df)
    legacy = os.path.join(workdir, "l")
    delimited.write_delimited(df, legacy)
    back = rows(delimited.read_delimited(spark, legacy))
    assert sum(back.values()) == 2
    bad = os.path.join(workdir, "bad")
    os.makedirs(bad)
    # A file made up for the test, with one line short of fields.
    with open(os.path.join(bad, "part-00000.txt"), "w", encoding="utf-8") as f:
        f.write("00000001;BRA;SP;1;A;B;Rua;t\r\n00000002;BRA;SP\r\n")
    with pytest.raises(Exception):
        delimited.read_delimited(spark, bad).collect()


def test_folder_loads_files_with_either_line_ending(spark, workdir):
    # Files made up for the test: CR LF, LF with a byte-order mark, and one with a short line.
    def line(code):
        return f"{code};BRA;SP;1;A;B;Rua C;tok"

    files = {
        "windows.csv": f"{line('00000001')}\r\n{line('00000002')}\r\n",
        "unix.csv": f"\ufeff{line('00000003')}\n{line('00000004')}\n",
        "bad.csv": f"{line('00000005')}\n00000006;BRA\n",
    }
    for name, text in files.items():
        with open(os.path.join(workdir, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    loaded, quarantined = delimited.load_folder(spark, workdir)
    got = {(os.path.basename(r.file_name), r.line_no, r.codigo, r.rua_hash) for r in loaded.collect()}
    assert got == {
        ("windows.csv", 1, "00000001", "tok"),
        ("windows.csv", 2, "00000002", "tok"),
        ("unix.csv", 1, "00000003", "tok"),
        ("unix.csv", 2, "00000004", "tok"),
    }
    assert {(os.path.basename(r.file_name), r.line_no) for r in quarantined.collect()} == {
        ("bad.csv", 1),
        ("bad.csv", 2),
    }


def test_lines_end_at_lf_only(spark, workdir):
    # A file made up for the test: a lone CR inside a field, two byte-order marks, an empty line.
    with open(os.path.join(workdir, "1.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("\ufeff\ufeffa\rb\r\n\ufeffc\r\r\n\nd")
    rows = delimited.read_lines(spark, workdir).collect()
    assert {r.line_no: r.line for r in rows} == {1: "a\rb", 2: "\ufeffc\r", 3: "", 4: "d"}
