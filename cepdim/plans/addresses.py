"""The address merge: five address parts, streets taking precedence.

Every part yields the seven address columns (cep, pais, uf, cod_cidade,
cidade, bairro, rua):

1. streets, each with every city matching its city id and state and every
   neighbourhood matching its first neighbourhood id and state;
2. localities that carry their own postal code;
3. community mailboxes, with the city matching their city id;
4. large mail recipients and 5. postal operating units, with the city and
   neighbourhood matching their ids (states not compared).

Parts 2-5 are fallbacks: they keep their own code, state and city id, drop
NULL codes, and are hidden by any street that has the same code. Only
streets hide; the fallbacks never hide one another, so a code may have
several rows. Lookup keys are not unique, so a lookup may multiply rows.

``compare`` decides how text is compared throughout (the street's state in
its lookups, the code test and the de-duplication): ``"folded"`` ignores
case and trailing spaces and keeps the row that sorts first byte-wise;
``"exact"`` compares bytes.

``tables`` maps source table names to DataFrames; only the columns used are
read, so Parquet scans are pruned to them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cepdim.functions.text import fold, replace_delimiter, street_label
from cepdim.operators.relational import (
    FOLDED,
    distinct_rows,
    enrich,
    exclude_covered,
    union_distinct,
    with_code,
)
from cepdim.schemas import ADDRESS_COLUMNS, COUNTRY

Tables = Mapping[str, DataFrame]

# Which source columns feed a fallback part: its own id, its address text,
# and whether it looks up a neighbourhood.
FALLBACK_SOURCES = {
    "localidade": ("log_localidade", "loc_nu", None, False),
    "cpc": ("log_cpc", "cpc_nu", "cpc_endereco", False),
    "grande_usuario": ("log_grande_usuario", "gru_nu", "gru_endereco", True),
    "unid_oper": ("log_unid_oper", "uop_nu", "uop_endereco", True),
}


def _null_text() -> Column:
    return F.lit(None).cast("string")


def to_address(df: DataFrame, mapping: Mapping[str, Column], country: str = COUNTRY) -> DataFrame:
    """Projects a source onto the seven address columns, in order.

    ``mapping`` gives the column for each address field; ``pais`` defaults
    to the country constant and any field it lacks is NULL.
    """
    nulls = {"cod_cidade": F.lit(None).cast("int")}
    cols = []
    for c in ADDRESS_COLUMNS:
        if c in mapping:
            cols.append(mapping[c].alias(c))
        elif c == "pais":
            cols.append(F.lit(country).alias(c))
        else:
            cols.append(nulls.get(c, _null_text()).alias(c))
    return df.select(*cols)


def _address(df: DataFrame, **cols: Column) -> DataFrame:
    return to_address(df, cols)


def _only(df: DataFrame, codes: DataFrame | None) -> DataFrame:
    if codes is None:
        return df
    return df.join(codes, fold("cep").eqNullSafe(codes["code"]), "left_semi")


def _streets_enriched(tables: Tables, compare: str, codes: DataFrame | None = None) -> DataFrame:
    folded = ["ufe_sg"] if compare == FOLDED else []
    streets = _only(tables["log_logradouro"], codes).select(
        "cep", "ufe_sg", "loc_nu", "bai_nu_ini", "tlo_tx", "log_no"
    )
    with_hood = enrich(
        streets,
        tables["log_bairro"],
        on={"bai_nu_ini": "bai_nu", "ufe_sg": "ufe_sg"},
        take={"bairro": "bai_no"},
        folded=folded,
    )
    with_city = enrich(
        with_hood,
        tables["log_localidade"],
        on={"loc_nu": "loc_nu", "ufe_sg": "ufe_sg"},
        take={"cod_cidade": "loc_nu", "cidade": "loc_no"},
        folded=folded,
    )
    return _address(
        with_city,
        cep=F.col("cep"),
        pais=F.lit(COUNTRY),
        uf=F.col("ufe_sg"),
        cod_cidade=F.col("cod_cidade"),
        cidade=F.col("cidade"),
        bairro=F.col("bairro"),
        rua=street_label("tlo_tx", "log_no"),
    )


def street_addresses(tables: Tables, compare: str = FOLDED) -> DataFrame:
    """Every street with its matched cities and neighbourhoods and its label.

    The city id comes from the matched city, so a miss gives NULL even when
    the street has an id. NULL codes stay. ``rua`` keeps any ';'.
    """
    return distinct_rows(_streets_enriched(tables, compare), compare)


def _fallback_rows(
    tables: Tables, kinds: tuple[str, ...], codes: DataFrame | None = None
) -> DataFrame:
    """The chosen fallback sources in one shape, before lookups.

    ``own_cidade`` is the locality's own name; ``city_key`` and ``bai_key``
    are the ids to look up (NULL where the source looks up nothing).
    """
    parts = []
    for kind in kinds:
        table, _id, text, has_hood = FALLBACK_SOURCES[kind]
        df = with_code(_only(tables[table], codes))
        is_locality = kind == "localidade"
        parts.append(
            df.select(
                F.col("cep"),
                F.col("ufe_sg").alias("uf"),
                F.col("loc_nu").alias("cod_cidade"),
                (F.col("loc_no") if is_locality else _null_text()).alias("own_cidade"),
                (F.lit(None).cast("int") if is_locality else F.col("loc_nu")).alias("city_key"),
                (F.col("bai_nu") if has_hood else F.lit(None).cast("int")).alias("bai_key"),
                (F.col(text) if text else _null_text()).alias("rua"),
            )
        )
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged


def _fallback_addresses(
    tables: Tables, kinds: tuple[str, ...], compare: str, codes: DataFrame | None = None
) -> DataFrame:
    """Fallback rows whose code no street has, with their lookups done.

    The sources are unioned first so that streets are probed once for all of
    them, and lookups run only on the rows that survive.
    """
    rows = exclude_covered(
        _fallback_rows(tables, kinds, codes),
        _only(tables["log_logradouro"], codes),
        key="cep",
        compare=compare,
    )
    if any(FALLBACK_SOURCES[k][0] != "log_localidade" for k in kinds):
        rows = enrich(
            rows,
            tables["log_localidade"],
            on={"city_key": "loc_nu"},
            take={"matched_cidade": "loc_no"},
        )
    else:
        rows = rows.withColumn("matched_cidade", _null_text())
    if any(FALLBACK_SOURCES[k][3] for k in kinds):
        rows = enrich(
            rows,
            tables["log_bairro"],
            on={"bai_key": "bai_nu"},
            take={"bairro": "bai_no"},
        )
    else:
        rows = rows.withColumn("bairro", _null_text())
    return _address(
        rows,
        cep=F.col("cep"),
        pais=F.lit(COUNTRY),
        uf=F.col("uf"),
        cod_cidade=F.col("cod_cidade"),
        cidade=F.coalesce(F.col("own_cidade"), F.col("matched_cidade")),
        bairro=F.col("bairro"),
        rua=F.col("rua"),
    )


def locality_addresses(tables: Tables, compare: str = FOLDED) -> DataFrame:
    """Localities with their own code that no street has; no neighbourhood or street."""
    return distinct_rows(_fallback_addresses(tables, ("localidade",), compare), compare)


def mailbox_addresses(tables: Tables, compare: str = FOLDED) -> DataFrame:
    """Community mailboxes whose code no street has, with their city names."""
    return distinct_rows(_fallback_addresses(tables, ("cpc",), compare), compare)


def large_user_addresses(tables: Tables, compare: str = FOLDED) -> DataFrame:
    """Large mail recipients whose code no street has, with city and neighbourhood."""
    return distinct_rows(_fallback_addresses(tables, ("grande_usuario",), compare), compare)


def postal_unit_addresses(tables: Tables, compare: str = FOLDED) -> DataFrame:
    """Postal operating units whose code no street has, with city and neighbourhood."""
    return distinct_rows(_fallback_addresses(tables, ("unid_oper",), compare), compare)


def consolidate(
    tables: Tables, compare: str = FOLDED, codes: DataFrame | None = None
) -> DataFrame:
    """All five parts merged and de-duplicated once, then ';' in rua made ','.

    The replacement comes after the de-duplication, so 'A; 1' and 'A, 1'
    end as two equal rows, as published. ``codes``
    (distinct folded ones, in a column ``code``) limits the merge to rows with
    one of them; city and neighbourhood lookups still see every row.
    """
    streets = _streets_enriched(tables, compare, codes)
    fallbacks = _fallback_addresses(tables, tuple(FALLBACK_SOURCES), compare, codes)
    merged = union_distinct(streets, fallbacks, compare=compare)
    return merged.withColumn("rua", replace_delimiter("rua"))
