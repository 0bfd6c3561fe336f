"""Checks on the sources and the merge, run before publishing.

Each returns a small report DataFrame. They are aggregations and joins with
map-side partial aggregation, so a code or city holding a third of all rows
is collapsed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.functions.text import fold, is_well_formed_code
from cepdim.operators.relational import FOLDED, comparison_key, keep_top_rank, scatter
from cepdim.schemas import ADDRESS_COLUMNS

Tables = Mapping[str, DataFrame]

# Sources that carry a postal code: report name, table and id column.
CODED_SOURCES = (
    ("logradouro", "log_logradouro", "log_nu"),
    ("localidade", "log_localidade", "loc_nu"),
    ("cpc", "log_cpc", "cpc_nu"),
    ("grande_usuario", "log_grande_usuario", "gru_nu"),
    ("unid_oper", "log_unid_oper", "uop_nu"),
)
# The sources a street code hides.
FALLBACK_CODED = CODED_SOURCES[1:]


def _coded_rows(tables: Tables, sources) -> DataFrame:
    """(source, id, cep) of every listed source, NULL codes dropped."""
    parts = [
        tables[table]
        .where(F.col("cep").isNotNull())
        .select(
            F.lit(name).alias("source"),
            F.col(id_col).cast("bigint").alias("id"),
            F.col("cep"),
        )
        for name, table, id_col in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hidden_fallback_codes(tables: Tables, compare: str = FOLDED) -> DataFrame:
    """Fallback records whose code some street also has, with how many streets.

    One row per distinct (source, id, cep); ``streets`` counts street rows,
    repeats included. Streets are counted per code before the join, so a code
    that very many streets share is one row there.
    """
    k = "__code"
    hidden = _coded_rows(tables, FALLBACK_CODED).distinct().withColumn(
        k, comparison_key("cep", compare)
    )
    street_counts = (
        tables["log_logradouro"]
        .select(comparison_key("cep", compare).alias(k))
        .where(F.col(k).isNotNull())
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias("streets"))
    )
    return hidden.join(street_counts, k, "inner").select("source", "id", "cep", "streets")


def _lookup_keys(lookup: DataFrame, id_col: str, compare: str) -> DataFrame:
    return (
        lookup.select(
            F.col(id_col).alias("__id"), comparison_key("ufe_sg", compare).alias("__st")
        )
        .where(F.col("__id").isNotNull() & F.col("__st").isNotNull())
        .distinct()
        .withColumn("__found", F.lit(True))
    )


def unmatched_street_lookups(tables: Tables, compare: str = FOLDED) -> DataFrame:
    """Streets whose city or neighbourhood lookup (id and state) finds nothing.

    One row per street id, with a flag per lookup. The lookups are reduced to
    their distinct keys first, so each street row meets at most one key row.
    """
    streets = tables["log_logradouro"].select(
        "log_nu", "loc_nu", "bai_nu_ini", comparison_key("ufe_sg", compare).alias("__st")
    )
    cities = _lookup_keys(tables["log_localidade"], "loc_nu", compare)
    hoods = _lookup_keys(tables["log_bairro"], "bai_nu", compare)
    s = streets.alias("s")
    checked = (
        s.join(
            cities.alias("c"),
            (F.col("s.loc_nu") == F.col("c.__id")) & (F.col("s.__st") == F.col("c.__st")),
            "left",
        )
        .select("s.*", F.col("c.__found").alias("__city"))
        .alias("s2")
        .join(
            hoods.alias("b"),
            (F.col("s2.bai_nu_ini") == F.col("b.__id")) & (F.col("s2.__st") == F.col("b.__st")),
            "left",
        )
        .select(
            F.col("s2.log_nu").alias("log_nu"),
            F.col("s2.__city").isNull().alias("city_missing"),
            F.col("b.__found").isNull().alias("bairro_missing"),
        )
    )
    return checked.where(F.col("city_missing") | F.col("bairro_missing")).distinct()


def ambiguous_lookup_keys(tables: Tables) -> DataFrame:
    """Lookup keys that more than one lookup row carries, so they multiply rows.

    Each lookup is keyed two ways: ``id`` alone, and ``id_state`` (id plus
    the folded state). Whole-row repeats count.
    """
    out = None
    for lookup, table, id_col in (
        ("localidade", "log_localidade", "loc_nu"),
        ("bairro", "log_bairro", "bai_nu"),
    ):
        df = tables[table].where(F.col(id_col).isNotNull())
        by_id = df.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("matches"))
        by_id = by_id.select(
            F.lit(lookup).alias("lookup"),
            F.lit("id").alias("match"),
            "id",
            F.lit(None).cast("string").alias("state"),
            "matches",
        )
        by_state = (
            df.where(F.col("ufe_sg").isNotNull())
            .groupBy(F.col(id_col).alias("id"), fold("ufe_sg").alias("state"))
            .agg(F.count(F.lit(1)).alias("matches"))
            .select(
                F.lit(lookup).alias("lookup"),
                F.lit("id_state").alias("match"),
                "id",
                "state",
                "matches",
            )
        )
        both = by_id.unionByName(by_state)
        out = both if out is None else out.unionByName(both)
    return out.where(F.col("matches") > 1)


def malformed_postal_codes(tables: Tables) -> DataFrame:
    """Records whose non-NULL code is not exactly eight ASCII digits."""
    rows = _coded_rows(tables, CODED_SOURCES)
    return rows.where(~is_well_formed_code("cep")).distinct()


def latest_street_per_code(tables: Tables) -> DataFrame:
    """Per postal code, the most recently updated street rows, ties and repeats kept.

    NULL update times rank last; NULL codes are left out.
    """
    streets = (
        tables["log_logradouro"]
        .where(F.col("cep").isNotNull())
        .select("cep", "log_nu", "dt_atualizacao")
    )
    return keep_top_rank(streets, ["cep"], ["dt_atualizacao"], descending=True)


def folded_duplicate_groups(exact_addresses: DataFrame) -> DataFrame:
    """Groups of distinct address rows that differ only in case or trailing spaces.

    Input: the byte-exact merge. Per group of at least two distinct rows,
    the row the folded merge keeps (first byte-wise) and how many variants.
    """
    keys = [fold(c) if c != "cod_cidade" else F.col(c) for c in ADDRESS_COLUMNS]
    distinct = scatter(exact_addresses.distinct(), *keys)
    groups = distinct.groupBy(*[k.alias(f"__g{i}") for i, k in enumerate(keys)]).agg(
        F.min(F.struct(*ADDRESS_COLUMNS)).alias("__first"),
        F.count(F.lit(1)).alias("variants"),
    )
    return groups.where(F.col("variants") > 1).select(
        *[F.col(f"__first.{c}").alias(c) for c in ADDRESS_COLUMNS], "variants"
    )


def codes_with_several_rows(addresses: DataFrame) -> DataFrame:
    """Non-NULL codes with more than one row in a merged address list."""
    return (
        addresses.where(F.col("cep").isNotNull())
        .groupBy("cep")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def approx_distinct_codes_by_state(tables: Tables, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct street codes per state (upper-cased, trimmed).

    HyperLogLog++ with a 1% standard error, so every estimate is far inside
    5% of the exact count; a state with no code gives 0. Memory is a fixed
    sketch per state, whatever the number of rows.
    """
    return (
        tables["log_logradouro"]
        .groupBy(F.upper(F.trim(F.col("ufe_sg"))).alias("state"))
        .agg(F.approx_count_distinct("cep", relative_error).cast("double").alias("codes"))
    )
