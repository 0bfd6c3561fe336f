"""Streaming jobs: tokens, line audits, file loads and the consolidated list.

Each takes streaming DataFrames (see :func:`stream_table`), an output
location and a checkpoint folder, and processes what has landed. Restarting
with the same checkpoint neither loses nor repeats rows:

- row-wise jobs write through Spark's file sink, which commits each
  micro-batch exactly once in its own metadata log;
- jobs that need a whole micro-batch (judging whole files, maintaining the
  merged list) use ``foreachBatch`` and commit into versioned tables with the
  stream's id and batch number as the commit tag, so a replayed batch is not applied twice.
"""

from __future__ import annotations

import functools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.functions.text import fold, replace_delimiter, street_label
from cepdim.functions.token import check_salt, street_token
from cepdim.operators.audit import audit_field_count
from cepdim.operators.relational import FOLDED
from cepdim.plans import addresses, changes
from cepdim.schemas import ADDRESS_SCHEMA, SOURCE_SCHEMAS, SOURCE_TABLES
from cepdim.sources import ledger, paths, store
from cepdim.sources.delimited import parse_files
from cepdim.streaming.sources import run_available

# Tables whose rows carry a postal code and become address rows.
CODED_TABLES = ("log_logradouro", "log_localidade", "log_cpc", "log_grande_usuario", "log_unid_oper")
# Where rows with a code name their city and their neighbourhood.
CITY_IDS = dict.fromkeys(("log_logradouro", "log_cpc", "log_grande_usuario", "log_unid_oper"), "loc_nu")
NEIGHBOURHOOD_IDS = {
    "log_logradouro": "bai_nu_ini", "log_grande_usuario": "bai_nu", "log_unid_oper": "bai_nu"
}
# Rows travel between the union and the batch as JSON; keep microseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def batch_tag(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """Names a micro-batch by its stream's own id, which Spark keeps in the checkpoint.

    Batch numbers start at 0 in every checkpoint, so a number alone would make
    the first batch of a new stream look like a replay of an earlier one.
    """
    stream = json.loads(paths.read_text(spark, paths.join(checkpoint_dir, "metadata")))
    return f"{stream['id']}-{batch_id}"


def street_tokens(streets: DataFrame, salt: str, output_dir: str, checkpoint_dir: str) -> None:
    """Appends (log_nu, rua, rua_hash) for every arriving street row.

    ``rua`` is the street label with ';' made ','; equal labels carry equal
    tokens. One row per input row, repeats kept.
    """
    check_salt(salt)
    labelled = streets.select(
        "log_nu", replace_delimiter(street_label("tlo_tx", "log_no")).alias("rua")
    )
    tokened = labelled.withColumn("rua_hash", street_token("rua", salt))
    run_available(tokened.writeStream.format("parquet").option("path", output_dir), checkpoint_dir)


def export_line_audit(lines: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Appends every arriving line whose field count is not eight."""
    bad = audit_field_count(lines).select("line_no", "file_name", "line", "field_count")
    run_available(bad.writeStream.format("parquet").option("path", output_dir), checkpoint_dir)


def load_export_files(
    lines: DataFrame, loaded_table: str, quarantine_table: str, checkpoint_dir: str
) -> None:
    """Checks each arriving file whole: its parsed lines load, or it is quarantined.

    A file is the lines sharing ``file_name``; it arrives whole within one
    micro-batch. Each batch's loaded and quarantined lines are appended to
    versioned tables under the batch's tag.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read for both writes
        try:
            loaded, quarantined = parse_files(batch)
            tag = batch_tag(lines.sparkSession, checkpoint_dir, batch_id)
            store.append(loaded, loaded_table, tag=tag)
            store.append(quarantined, quarantine_table, tag=tag)
        finally:
            batch.unpersist()

    run_available(lines.writeStream.foreachBatch(each_batch), checkpoint_dir)


def follow_street_changes(deliveries: DataFrame, changes_table: str, checkpoint_dir: str) -> None:
    """Remembers the newest change of every street while deliveries arrive in any order.

    Spark keeps the change with the highest ``mud_nu`` per street in the stream's state,
    withdrawals too, so an older change that comes late finds the newer one and alters
    nothing. Each micro-batch appends the present state of the streets it brought to
    ``changes_table``; :func:`current_streets` reads the table of streets from it.
    """
    spark = deliveries.sparkSession
    columns = [c for c in deliveries.columns if c != "log_nu"]
    newest = deliveries.groupBy("log_nu").agg(F.max_by(F.struct(*columns), "mud_nu").alias("c"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, changes_table, tag=batch_tag(spark, checkpoint_dir, batch_id))

    writer = newest.select("log_nu", "c.*").writeStream.outputMode("update")
    run_available(writer.foreachBatch(each_batch), checkpoint_dir)


def current_streets(streets: DataFrame, changes_table: str) -> DataFrame:
    """One row per street that exists, by the exported ``streets`` and the changes followed."""
    exported = streets.dropDuplicates(["log_nu"])
    return changes.current_streets(exported, store.read(streets.sparkSession, changes_table))


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """The six source streams as one stream of (table, row as JSON).

    The sources are always unioned in the same table order: the checkpoint
    tracks each source by its position, so a restart must rebuild the same
    order whatever order the caller's mapping has.
    """
    missing = [name for name in SOURCE_TABLES if name not in streams]
    if missing:
        raise ValueError(f"streams missing for {missing}")
    parts = [
        streams[name].select(
            F.lit(name).alias("table"),
            F.to_json(F.struct(*streams[name].columns), JSON_OPTIONS).alias("row"),
        )
        for name in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def maintain_consolidation(
    streams: dict[str, DataFrame],
    state_root: str,
    result_table: str,
    checkpoint_dir: str,
    compare: str = FOLDED,
) -> None:
    """Keeps the merged address list current as rows of the six sources arrive.

    The merged rows of one postal code (compared folded) depend only on the
    street and fallback rows with that code and on the city and
    neighbourhood rows their ids point to. So each micro-batch:

    1. appends its rows to the accumulated source tables under ``state_root``;
    2. finds the codes it touches: the codes of its own coded rows, and the
       codes of accumulated rows whose city or neighbourhood id it delivers;
    3. merges again only the rows with those codes (lookups in full) and appends
       to ``result_table`` which merged rows come and go, in one commit.

    ``ledger.read`` gives the merged list from ``result_table``.

    A fallback row emitted earlier goes once a street with its code arrives,
    a street that arrives before its city ends with the city's name, and the
    result does not depend on arrival order. Batches are committed under
    their id, so a restart from the checkpoint neither loses nor repeats one.
    """
    spark = next(iter(streams.values())).sparkSession
    state = {name: paths.join(state_root, name) for name in SOURCE_TABLES}

    def accumulated(name: str) -> DataFrame:
        if store.exists(spark, state[name]):
            return store.read(spark, state[name])
        return spark.createDataFrame([], SOURCE_SCHEMAS[name])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_dir, batch_id)
        # At most six rows: which tables this batch brought rows for.
        per_table = batch.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()
        counts = {r["table"]: r["n"] for r in per_table}
        for name in counts:
            rows = batch.where(F.col("table") == name).select(
                F.from_json("row", SOURCE_SCHEMAS[name], JSON_OPTIONS).alias("r")
            )
            store.append(rows.select("r.*"), state[name], tag=tag, validate=False)
        if not counts or store.find_tag(spark, result_table, tag) is not None:
            return
        tables = {n: accumulated(n) for n in SOURCE_TABLES}
        if not store.exists(spark, result_table):
            ledger.replace(addresses.consolidate(tables, compare), result_table, tag=tag)
            return
        arrived = {n: store.read_tagged(spark, state[n], tag) for n in counts}
        codes = touched_codes(tables, arrived).persist()
        try:
            listed = store.read(spark, result_table)
            listed = listed.join(codes, fold("cep").eqNullSafe(codes["code"]), "left_semi")
            merged = addresses.consolidate(tables, compare, codes=codes)
            ledger.append(ledger.changes_to(listed, merged), result_table, tag=tag)
        finally:
            codes.unpersist()

    run_available(tagged_union(streams).writeStream.foreachBatch(each_batch), checkpoint_dir)
    if not store.exists(spark, result_table):
        # Nothing has arrived yet: the list exists, empty.
        ledger.replace(spark.createDataFrame([], ADDRESS_SCHEMA), result_table)


def touched_codes(tables: dict[str, DataFrame], arrived: dict[str, DataFrame]) -> DataFrame:
    """Folded codes whose merged rows may change with the arrived rows.

    The arrived rows' own codes, plus the codes of accumulated rows that
    point at an arrived city id or neighbourhood id (their lookups change).
    The id sets are the batch's, so the probes are semi joins against small
    sides.
    """
    code = fold("cep").alias("code")
    parts = [arrived[n].select(code) for n in CODED_TABLES if n in arrived]
    for source, own_id, pointing in (
        ("log_localidade", "loc_nu", CITY_IDS),
        ("log_bairro", "bai_nu", NEIGHBOURHOOD_IDS),
    ):
        if source in arrived:
            ids = arrived[source].select(F.col(own_id).alias("__id")).distinct()
            for name, id_col in pointing.items():
                rows = tables[name]
                parts.append(rows.join(ids, rows[id_col] == ids["__id"], "left_semi").select(code))
    return functools.reduce(DataFrame.unionByName, parts).distinct()
