"""Declared schemas of the source tables and of what the jobs publish.

Postal codes are always text: they are eight digits with leading zeros and
sometimes malformed, so no reader may infer their type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# The six tables an address-directory export delivers, in load order.
SOURCE_TABLES = (
    "log_logradouro",
    "log_bairro",
    "log_localidade",
    "log_cpc",
    "log_grande_usuario",
    "log_unid_oper",
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "log_logradouro": _schema(
        "log_nu BIGINT, ufe_sg STRING, loc_nu INT, bai_nu_ini INT, bai_nu_fim INT, "
        "tlo_tx STRING, log_no STRING, log_no_abrev STRING, log_complemento STRING, "
        "cep STRING, log_sta_tlo STRING, dt_atualizacao TIMESTAMP_NTZ"
    ),
    "log_localidade": _schema(
        "loc_nu INT, ufe_sg STRING, loc_no STRING, cep STRING, loc_in_sit STRING, "
        "loc_in_tipo_loc STRING, loc_nu_sub INT, loc_no_abrev STRING, mun_nu STRING"
    ),
    "log_bairro": _schema(
        "bai_nu INT, ufe_sg STRING, loc_nu INT, bai_no STRING, bai_no_abrev STRING"
    ),
    "log_cpc": _schema(
        "cpc_nu BIGINT, ufe_sg STRING, loc_nu INT, cpc_no STRING, cpc_endereco STRING, "
        "cep STRING"
    ),
    "log_grande_usuario": _schema(
        "gru_nu BIGINT, ufe_sg STRING, loc_nu INT, bai_nu INT, log_nu BIGINT, "
        "gru_no STRING, gru_endereco STRING, cep STRING"
    ),
    "log_unid_oper": _schema(
        "uop_nu BIGINT, ufe_sg STRING, loc_nu INT, bai_nu INT, log_nu BIGINT, "
        "uop_no STRING, uop_endereco STRING, cep STRING, uop_in_cp BOOLEAN"
    ),
}

# One consolidated address: the seven columns every address part produces.
ADDRESS_SCHEMA = _schema(
    "cep STRING, pais STRING, uf STRING, cod_cidade INT, cidade STRING, "
    "bairro STRING, rua STRING"
)
ADDRESS_COLUMNS = tuple(ADDRESS_SCHEMA.fieldNames())

# The published dimension (and its backup): the address renamed, plus the token.
DIMENSION_SCHEMA = _schema(
    "codigo STRING, pais STRING, uf STRING, cod_cidade INT, cidade STRING, "
    "bairro STRING, rua STRING, rua_hash STRING"
)
DIMENSION_COLUMNS = tuple(DIMENSION_SCHEMA.fieldNames())

# Lines of delivered ';' files, one row per line.
EXPORT_LINES_SCHEMA = _schema("line_no BIGINT, file_name STRING, line STRING")

# A parsed line of a ';' dimension file, with where it came from.
LOADED_LINE_SCHEMA = _schema(
    "file_name STRING, line_no BIGINT, codigo STRING, pais STRING, uf STRING, "
    "cod_cidade INT, cidade STRING, bairro STRING, rua STRING, rua_hash STRING"
)

# Changes to streets between full exports, as they are delivered.
STREET_CHANGES_SCHEMA = StructType(
    _schema("mud_nu BIGINT, ent_nu BIGINT, log_operacao STRING").fields
    + SOURCE_SCHEMAS["log_logradouro"].fields
)

TABLE_SCHEMAS: dict[str, StructType] = {
    **SOURCE_SCHEMAS,
    "log_logradouro_delta": STREET_CHANGES_SCHEMA,
    "dim_postal": DIMENSION_SCHEMA,
    "dim_postal_backup": DIMENSION_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}

# Country code every address carries.
COUNTRY = "BRA"
