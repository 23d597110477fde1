"""Central schema definitions for every record the library reads or writes.

Column names are in Portuguese because existing producers and consumers depend on them.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
COUNT_MAP = MapType(STRING, LONG)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def merge_schemas(first: StructType, second: StructType) -> StructType:
    """Concatenate the fields of two schemas."""
    return StructType([*first, *second])


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return `schema` with the given columns appended."""
    return merge_schemas(schema, build_schema(**column_types))


def project_schema(schema: StructType, field_paths: Iterable[str]) -> StructType:
    """The named columns of `schema`. A name like 'raw_aih.n_aih' keeps only part of a struct."""
    subpaths_by_column: dict[str, list[str]] = {}
    for field_path in field_paths:
        column, _, subpath = field_path.partition(".")
        subpaths_by_column.setdefault(column, []).append(subpath)
    return build_schema(
        **{
            column: (
                project_schema(schema[column].dataType, subpaths)
                if all(subpaths)
                else schema[column].dataType
            )
            for column, subpaths in subpaths_by_column.items()
        }
    )


# The 42 columns of a billed hospital admission authorization (AIH), in source order.
RAW_ADMISSION_SCHEMA = build_schema(
    ano_cmpt=INT,
    mes_cmpt=INT,
    dt_inter=STRING,
    dt_saida=STRING,
    cep=STRING,
    munic_res=STRING,
    munic_mov=STRING,
    cgc_hosp=STRING,
    cnes=STRING,
    nasc=STRING,
    sexo=INT,
    idade=INT,
    cod_idade=INT,
    nacional=STRING,
    instru=INT,
    raca_cor=INT,
    etnia=STRING,
    cbor=STRING,
    morte=INT,
    uti_mes_to=INT,
    marca_uti=INT,
    val_uti=MONEY,
    proc_solic=STRING,
    proc_rea=STRING,
    val_sh=MONEY,
    val_sp=MONEY,
    n_aih=STRING,
    val_tot=MONEY,
    infehosp=INT,
    ind_vdrl=INT,
    diag_princ=STRING,
    diag_secun=STRING,
    diagsec1=STRING,
    diagsec2=STRING,
    diagsec3=STRING,
    diagsec4=STRING,
    diagsec5=STRING,
    diagsec6=STRING,
    diagsec7=STRING,
    diagsec8=STRING,
    diagsec9=STRING,
    cid_morte=STRING,
)

NESTED_ADMISSION_SCHEMA = build_schema(
    **{
        field.name: DOUBLE if field.dataType == MONEY else field.dataType
        for field in RAW_ADMISSION_SCHEMA
    }
)

# The 18 analytic fields of an event. The views read only these fields.
BASE_EVENT_SCHEMA = build_schema(
    id=STRING,
    emitido_em=STRING,
    uf=STRING,
    municipio_codigo=STRING,
    cnes=STRING,
    cid_principal=STRING,
    cid_descricao=STRING,
    sexo=STRING,
    faixa_etaria=STRING,
    idade=INT,
    carater_internacao=STRING,
    data_internacao=STRING,
    data_alta=STRING,
    dias_permanencia=INT,
    valor_aih=DOUBLE,
    obito=BOOLEAN,
    uti=BOOLEAN,
    procedimento_principal=STRING,
)

EVENT_SCHEMA = extend_schema(
    BASE_EVENT_SCHEMA,
    source_table=STRING,
    replay_sequence=LONG,
    replay_cycle=INT,
    raw_aih=NESTED_ADMISSION_SCHEMA,
)

ARCHIVED_EVENT_SCHEMA = extend_schema(EVENT_SCHEMA, ingestao_timestamp=TIMESTAMP)

# An archived event plus the Kafka partition and offset of its source message.
EVENT_WITH_OFFSET_SCHEMA = extend_schema(
    ARCHIVED_EVENT_SCHEMA, kafka_partition=LONG, kafka_offset=LONG
)

# Maps table column names to JSON field names where the two differ.
JSON_FIELD_NAMES = {
    "emitido_em": "timestamp",
    "ingestao_timestamp": "_ingestao_timestamp",
}

MESSAGE_SCHEMA = build_schema(
    kafka_partition=LONG,
    kafka_offset=LONG,
    kafka_timestamp=TIMESTAMP,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

MESSAGE_WITH_HEADERS_SCHEMA = extend_schema(
    MESSAGE_SCHEMA, headers=MapType(STRING, STRING)
)

PARTITION_OFFSET_COLUMNS = ("kafka_partition", "kafka_offset")

ARCHIVE_LINE_SCHEMA = build_schema(file_name=STRING, json_line=STRING)

METRIC_SAMPLE_SCHEMA = build_schema(
    metric=STRING, labels=MapType(STRING, STRING), ts=TIMESTAMP, sample_value=DOUBLE
)

STATE_PREFIX_SCHEMA = build_schema(prefixo=STRING, uf=STRING, regiao=STRING)
