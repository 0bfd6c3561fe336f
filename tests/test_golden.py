"""The merge and the published rows on a small hand-checked set of addresses.

Every row here is made up for the test; each covers one rule of the merge.
"""

from __future__ import annotations

from collections import Counter

import pytest

from cepdim.functions.token import token_function
from cepdim.plans.addresses import consolidate
from cepdim.plans.dimension import build_dimension
from cepdim.schemas import SOURCE_SCHEMAS

# A salt made up for the tests.
SALT = "fixture-salt"

ROWS = {
    "log_localidade": [
        dict(loc_nu=1, ufe_sg="SP", loc_no="São Paulo", cep=None),
        dict(loc_nu=2, ufe_sg="SP", loc_no="Borá", cep="19740000"),
        dict(loc_nu=3, ufe_sg="RJ", loc_no="Paraty", cep="01001000"),
    ],
    "log_bairro": [
        dict(bai_nu=10, ufe_sg="SP", bai_no="Sé"),
        dict(bai_nu=11, ufe_sg="RJ", bai_no="Centro"),
    ],
    "log_logradouro": [
        dict(cep="01001000", ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx="Praça", log_no="da Sé"),
        dict(cep="01001000", ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx="Praça", log_no="da Sé"),
        dict(cep="01002000", ufe_sg="SP", loc_nu=1, bai_nu_ini=11, tlo_tx="Rua", log_no="Augusta"),
        dict(cep="01003000", ufe_sg="RJ", loc_nu=1, bai_nu_ini=11, tlo_tx="Rua", log_no="Direita"),
        dict(cep="01004000", ufe_sg="SP", loc_nu=1, bai_nu_ini=None, tlo_tx=None, log_no="Sem Tipo"),
        dict(cep="01005000", ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx=None, log_no=None),
        dict(cep="01006000", ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx="Rua", log_no="A; 1"),
        dict(cep="01006000", ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx="Rua", log_no="A, 1"),
        dict(cep="01007000", ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx="Rua", log_no='"A", 1'),
        dict(cep="01008000", ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx="Rua", log_no="Bela"),
        dict(cep="01008000", ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx="RUA", log_no="BELA "),
        dict(cep=None, ufe_sg="SP", loc_nu=1, bai_nu_ini=10, tlo_tx="Rua", log_no="Sem CEP"),
    ],
    "log_cpc": [
        dict(cep="19740000", ufe_sg="SP", loc_nu=2, cpc_endereco="Rua Um"),
        dict(cep="30000001", ufe_sg="MG", loc_nu=99, cpc_endereco="Sítio"),
        dict(cep="01001000", ufe_sg="SP", loc_nu=1, cpc_endereco="Oculta"),
        dict(cep=None, ufe_sg="SP", loc_nu=1, cpc_endereco="Nula"),
    ],
    "log_grande_usuario": [
        dict(cep="40000001", ufe_sg="RJ", loc_nu=1, bai_nu=10, gru_endereco="Av. Dois"),
        dict(cep="40000002", ufe_sg="SP", loc_nu=1, bai_nu=None, gru_endereco=""),
        dict(cep="01002000", ufe_sg="SP", loc_nu=1, bai_nu=10, gru_endereco="Oculta"),
    ],
    "log_unid_oper": [
        dict(cep="40000001", ufe_sg="RJ", loc_nu=1, bai_nu=10, uop_endereco="Av. Dois"),
        dict(cep="50000001", ufe_sg="SP", loc_nu=1, bai_nu=99, uop_endereco=None),
        dict(cep=None, ufe_sg="SP", loc_nu=1, bai_nu=10, uop_endereco="Nula"),
    ],
}

EXACT = [
    ("01001000", "BRA", "SP", 1, "São Paulo", "Sé", "Praça da Sé"),
    ("01002000", "BRA", "SP", 1, "São Paulo", None, "Rua Augusta"),
    ("01003000", "BRA", "RJ", None, None, "Centro", "Rua Direita"),
    ("01004000", "BRA", "SP", 1, "São Paulo", None, " Sem Tipo"),
    ("01005000", "BRA", "SP", 1, "São Paulo", "Sé", " "),
    ("01006000", "BRA", "SP", 1, "São Paulo", "Sé", "Rua A, 1"),
    ("01006000", "BRA", "SP", 1, "São Paulo", "Sé", "Rua A, 1"),
    ("01007000", "BRA", "SP", 1, "São Paulo", "Sé", 'Rua "A", 1'),
    ("01008000", "BRA", "SP", 1, "São Paulo", "Sé", "Rua Bela"),
    ("01008000", "BRA", "SP", 1, "São Paulo", "Sé", "RUA BELA "),
    (None, "BRA", "SP", 1, "São Paulo", "Sé", "Rua Sem CEP"),
    ("19740000", "BRA", "SP", 2, "Borá", None, None),
    ("19740000", "BRA", "SP", 2, "Borá", None, "Rua Um"),
    ("30000001", "BRA", "MG", 99, None, None, "Sítio"),
    ("40000001", "BRA", "RJ", 1, "São Paulo", "Sé", "Av. Dois"),
    ("40000002", "BRA", "SP", 1, "São Paulo", None, ""),
    ("50000001", "BRA", "SP", 1, "São Paulo", None, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    out = {}
    for name, rows in ROWS.items():
        schema = SOURCE_SCHEMAS[name]
        filled = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        out[name] = spark.createDataFrame(filled, schema).repartition(3)
    return out


def test_exact_merge(tables):
    got = Counter(tuple(r) for r in consolidate(tables, "exact").collect())
    assert got == Counter(EXACT)


def test_folded_merge(tables):
    expected = Counter(EXACT)
    expected.pop(("01008000", "BRA", "SP", 1, "São Paulo", "Sé", "Rua Bela"))
    got = Counter(tuple(r) for r in consolidate(tables, "folded").collect())
    assert got == expected
    assert sum(got.values()) == 16


def test_published_rows(tables):
    token = token_function(SALT)
    built = build_dimension(consolidate(tables), SALT)
    rows = {(r["codigo"], r["rua"]): r for r in built.collect()}
    quoted = rows[("01007000", "Rua A, 1")]
    assert quoted["rua_hash"] == token('Rua "A", 1') != token("Rua A, 1")
    empty = rows[("40000002", None)]
    assert empty["rua_hash"] is None
    blank = rows[("01005000", " ")]
    assert blank["rua_hash"] == "vHYXZpq+00saJAZHpVx0"
    assert built.count() == 16
