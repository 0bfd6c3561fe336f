"""Street changes between full exports, and what they mean for published addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cepdim.functions.text import fold
from cepdim.schemas import SOURCE_SCHEMAS
from cepdim.sources.scratch import stored

STREET_COLUMNS = SOURCE_SCHEMAS["log_logradouro"].fieldNames()
HISTORY_COLUMNS = ("ufe_sg", "loc_nu", "bai_nu_ini", "tlo_tx", "log_no", "cep")
WITHDRAWN = "DEL"


def current_streets(streets: DataFrame, changes: DataFrame) -> DataFrame:
    """The streets after all delivered changes.

    For each street the change with the highest ``mud_nu`` counts, whichever
    delivery brought it: a withdrawal removes the street, any other change
    replaces its exported rows or adds it. Other streets stay as exported.
    """
    change = F.struct("log_operacao", *STREET_COLUMNS)
    latest = changes.groupBy("log_nu").agg(F.max_by(change, "mud_nu").alias("c"))
    changed = latest.where(~F.col("c.log_operacao").eqNullSafe(WITHDRAWN)).select("c.*")
    kept = streets.join(latest.select("log_nu"), "log_nu", "left_anti")
    return kept.select(*STREET_COLUMNS).unionByName(changed.select(*STREET_COLUMNS))


def street_history(streets: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every street, numbered from 1, with the time it was valid.

    A street starts with its exported row, if any, and then follows its changes
    by ``mud_nu``. A withdrawal ends the state before it and has no row.
    Repeated exported rows and repeated changes count once.
    """
    state = F.struct(*HISTORY_COLUMNS, "dt_atualizacao")
    exported = streets.groupBy("log_nu").agg(F.min(state).alias("s")).select(
        "log_nu", F.lit(None).cast("bigint").alias("step"), F.lit(False).alias("gone"), "s"
    )
    gone = F.col("log_operacao").eqNullSafe(WITHDRAWN)
    changed = changes.groupBy("log_nu", F.col("mud_nu").alias("step")).agg(
        F.min(F.struct(gone.alias("gone"), state.alias("s"))).alias("c")
    )
    steps = exported.union(changed.select("log_nu", "step", "c.gone", "c.s"))
    in_order = Window.partitionBy("log_nu").orderBy(F.col("step").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        steps.withColumn("valid_to", F.lead("s.dt_atualizacao").over(in_order))
        .withColumn("version", F.count_if(~F.col("gone")).over(so_far))
        .where(~F.col("gone"))
        .select(
            "log_nu",
            "version",
            *[f"s.{c}" for c in HISTORY_COLUMNS],
            F.col("s.dt_atualizacao").alias("valid_from"),
            "valid_to",
        )
    )


def recoded_addresses(old: DataFrame, new: DataFrame) -> DataFrame:
    """Published addresses whose code no longer applies, with the codes they have now.

    ``old`` and ``new`` are dimension rows. An address is its state, city id,
    neighbourhood and street; text compares ignoring case and trailing spaces.
    Addresses that vanished or only gained codes do not appear.
    """
    keys = {"__uf": fold("uf"), "__city": F.col("cod_cidade")}
    keys |= {"__hood": fold("bairro"), "__street": fold("rua")}

    def coded(df: DataFrame) -> DataFrame:
        known = df.where(F.col("codigo").isNotNull() & F.col("cod_cidade").isNotNull())
        return known.withColumns(keys | {"code": F.rtrim("codigo")})

    now = coded(new).groupBy(*keys).agg(
        F.sort_array(F.collect_set("code")).alias("new_codes"),
        F.min(F.struct("uf", "bairro", "rua")).alias("a"),
    )
    before = coded(old).select(*keys, F.col("code").alias("old_code")).distinct().alias("before")
    now = now.alias("now")
    same = [F.col(f"before.{k}").eqNullSafe(F.col(f"now.{k}")) for k in keys]
    return (
        before.join(now, same)
        .where(~F.array_contains("new_codes", F.col("old_code")))
        .select(
            "old_code",
            "a.uf",
            F.col("now.__city").alias("cod_cidade"),
            "a.bairro",
            "a.rua",
            "new_codes",
        )
    )


def code_moves(streets: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What street changes did to codes; returns (moves, codes in use).

    A move is a change after which its street no longer has the code it had just
    before: (mud_nu, old_code, next_code), ``next_code`` NULL where the street then has
    none. The codes in use are those streets have after all changes.
    """
    exported = streets.groupBy("log_nu").agg(F.min("cep").alias("cep"))
    withdrawn = F.col("log_operacao").eqNullSafe(WITHDRAWN)
    changed = changes.groupBy("log_nu", "mud_nu").agg(
        F.min(F.when(~withdrawn, F.col("cep"))).alias("cep")
    )
    steps = exported.select("log_nu", F.lit(None).cast("bigint").alias("mud_nu"), "cep")
    in_order = Window.partitionBy("log_nu").orderBy(F.col("mud_nu").asc_nulls_first())
    steps = steps.unionByName(changed).select(
        "mud_nu",
        F.lag("cep").over(in_order).alias("old_code"),
        F.col("cep").alias("next_code"),
        F.lead("log_nu").over(in_order).isNull().alias("last"),
    )
    left = F.col("old_code").isNotNull() & ~F.col("old_code").eqNullSafe(F.col("next_code"))
    in_use = steps.where(F.col("last") & F.col("next_code").isNotNull())
    return (
        steps.where(left).select("mud_nu", "old_code", "next_code"),
        in_use.select(F.col("next_code").alias("code")).distinct(),
    )


def retired_code_successors(streets: DataFrame, changes: DataFrame) -> DataFrame:
    """For every street code that no street has any more, the code that applies now.

    A retired code's successor is the code its street took in the latest change that
    left it. Successors are followed until one is in use (``final_code``) or there is
    none (NULL); ``moves`` counts those followed. Each round doubles the stretch that
    every row has followed, so a chain of n successors takes about log2(n) rounds.
    Chains always end: each successor was left by a later change than the code before it.
    """
    moves, in_use = code_moves(streets, changes)
    latest = moves.groupBy("old_code").agg(F.max_by("next_code", "mud_nu").alias("final_code"))
    links = latest.join(in_use, F.col("old_code") == F.col("code"), "left_anti").select(
        "old_code",
        "final_code",
        F.col("final_code").isNotNull().cast("bigint").alias("moves"),
        F.lit(True).alias("open"),
    )
    links = stored(links, "code-successors")
    while not links.where("open").isEmpty():
        onward = links.select(
            F.col("old_code").alias("at"), F.col("final_code").alias("next"), F.col("moves").alias("more")
        )
        retired = F.col("at").isNotNull()
        links = links.join(onward, F.col("final_code") == F.col("at"), "left").select(
            "old_code",
            F.when(retired, F.col("next")).otherwise(F.col("final_code")).alias("final_code"),
            (F.col("moves") + F.coalesce("more", F.lit(0))).alias("moves"),
            retired.alias("open"),
        )
        links = stored(links, "code-successors")
    return links.drop("open")
