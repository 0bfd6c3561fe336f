"""Streaming jobs against the batch jobs, with rows landing in odd orders.

The landing folders are made by the test from the sf0.001 tables: each table
is cut into several Parquet files that land in separate rounds, and the
stream is restarted from its checkpoint between rounds.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from cepdim import jobs
from cepdim.plans import sql_text
from cepdim.plans.addresses import consolidate
from cepdim.schemas import SOURCE_TABLES
from cepdim.sources import ledger
from cepdim.sources.tables import read_sources
from cepdim.streaming import jobs as streaming
from cepdim.streaming.sources import stream_table
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_over, rows_of, sql_rows

# A salt made up for the tests.
SALT = "fixture-salt"
SF = data_dir("sf0.001")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def land(landing: str, table: str, pieces: int, round_no: int, of_rounds: int) -> None:
    """Writes this round's share of a table's rows as files in its landing folder."""
    data = pq.read_table(os.path.join(SF, f"{table}.parquet"))
    folder = os.path.join(landing, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = data.num_rows
    for k in range(pieces):
        if k % of_rounds != round_no:
            continue
        lo, hi = n * k // pieces, n * (k + 1) // pieces
        pq.write_table(data.slice(lo, hi - lo), os.path.join(folder, f"part-{k:03d}.parquet"))


def test_street_tokens_across_restarts(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, d) for d in ("landing", "out", "ckpt"))
    for round_no in range(2):
        land(landing, "log_logradouro", 5, round_no, 2)
        streets = stream_table(spark, landing, "log_logradouro", max_files_per_trigger=1)
        streaming.street_tokens(streets, SALT, out, ckpt)
    got = rows(spark.read.parquet(out))
    batch = jobs.street_label_tokens(spark, SF, SALT)
    token = {r["rua"]: r["rua_hash"] for r in batch.collect()}
    streets = read_sources(spark, SF)["log_logradouro"].collect()
    assert sum(got.values()) == len(streets)
    assert all(token[rua] == h for (_, rua, h) in got)


def run_merge(spark, workdir, order):
    landing = os.path.join(workdir, "landing")
    result = os.path.join(workdir, "result")
    for group in order:
        for table in group:
            land(landing, table, 1, 0, 1)
        streams = {t: stream_table(spark, landing, t) for t in SOURCE_TABLES if _landed(landing, t)}
        for t in SOURCE_TABLES:
            if t not in streams:
                os.makedirs(os.path.join(landing, f"{t}.parquet"), exist_ok=True)
                streams[t] = stream_table(spark, landing, t)
        streaming.maintain_consolidation(
            streams, os.path.join(workdir, "state"), result, os.path.join(workdir, "ckpt")
        )
    return rows(ledger.read(spark, result))


def _landed(landing: str, table: str) -> bool:
    return os.path.isdir(os.path.join(landing, f"{table}.parquet"))


def test_maintained_merge_ends_as_batch_merge(spark, workdir, tmp_path):
    expected = rows(consolidate(read_sources(spark, SF)))
    fallbacks_first = [
        ("log_localidade", "log_cpc", "log_grande_usuario", "log_unid_oper"),
        ("log_bairro",),
        ("log_logradouro",),
    ]
    streets_first = [
        ("log_logradouro",),
        ("log_cpc", "log_grande_usuario", "log_unid_oper"),
        ("log_localidade", "log_bairro"),
    ]
    assert run_merge(spark, os.path.join(workdir, "a"), fallbacks_first) == expected
    assert run_merge(spark, str(tmp_path / "b"), streets_first) == expected


def test_maintained_merge_with_nothing_landed(spark, workdir):
    landing = os.path.join(workdir, "landing")
    for t in SOURCE_TABLES:
        os.makedirs(os.path.join(landing, f"{t}.parquet"))
    streams = {t: stream_table(spark, landing, t) for t in SOURCE_TABLES}
    result = os.path.join(workdir, "result")
    streaming.maintain_consolidation(
        streams, os.path.join(workdir, "state"), result, os.path.join(workdir, "ckpt")
    )
    df = ledger.read(spark, result)
    assert df.count() == 0
    assert df.columns == ["cep", "pais", "uf", "cod_cidade", "cidade", "bairro", "rua"]


def test_current_streets_do_not_depend_on_the_order_of_deliveries(spark, workdir):
    changes = pq.read_table(os.path.join(SF, "log_logradouro_delta.parquet"))
    numbers = sorted(set(changes["ent_nu"].to_pylist()))
    orders = [
        numbers,
        [*reversed(numbers), numbers[-1]],  # the latest comes first, and once more at the end
        [*numbers[::2], *numbers[1::2]],
    ]
    streets = read_sources(spark, SF, ("log_logradouro",))["log_logradouro"]
    expected = sql_rows(duckdb_over(SF), sql_text("current_streets"))
    for case, order in enumerate(orders):
        landing = os.path.join(workdir, str(case))
        folder = os.path.join(landing, "log_logradouro_delta.parquet")
        table, ckpt = os.path.join(landing, "changes"), os.path.join(landing, "ckpt")
        os.makedirs(folder)
        # The stream stops after every third of the deliveries and starts again.
        third = len(order) // 3 + 1
        for start in range(0, len(order), third):
            arrived = [changes.filter(pc.field("ent_nu") == n) for n in order[start : start + third]]
            pq.write_table(pa.concat_tables(arrived), os.path.join(folder, f"part-{start:03d}.parquet"))
            stream = stream_table(spark, landing, "log_logradouro_delta")
            streaming.follow_street_changes(stream, table, ckpt)
        assert_same_rows(rows_of(streaming.current_streets(streets, table)), expected)
