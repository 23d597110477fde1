from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_admission, admissions, at, make_df
from tests.compare import assert_rows_equal
from wardflow.functions.cleaning import WHITESPACE
from wardflow.operators.normalize import Load, normalize, renormalize, to_events
from wardflow.schemas import EVENT_SCHEMA, RAW_ADMISSION_SCHEMA, STRING, build_schema
from wardflow.sources.raw import conform_admissions

# Each case is (overrides for the default raw row, event field to check, expected value).
CASES = [
    ({"cnes": " a "}, "cnes", "a"),
    ({"cnes": "\t\u00a0a b\u3000\n"}, "cnes", "a b"),
    ({"cnes": "\u200ba"}, "cnes", "\u200ba"),
    ({"cnes": "  "}, "cnes", None),
    ({"diag_princ": "j18 "}, "cid_principal", "j18"),
    ({"dt_inter": " 20240229"}, "data_internacao", "2024-02-29 00:00:00"),
    (
        {"dt_inter": f"{WHITESPACE}20240229{WHITESPACE}"},
        "data_internacao",
        "2024-02-29 00:00:00",
    ),
    ({"dt_inter": "\u200b20240229"}, "data_internacao", None),
    ({"dt_inter": "2024-02-29"}, "data_internacao", None),
    ({"dt_inter": "20240229\n1"}, "data_internacao", None),
    ({"dt_inter": "00010101"}, "data_internacao", "0001-01-01 00:00:00"),
    ({"dt_inter": "15821010"}, "data_internacao", "1582-10-10 00:00:00"),
    *(
        ({"dt_inter": text}, "data_internacao", None)
        for text in (
            "20230229",
            "20231301",
            "00000000",
            "00000101",
            "2023011",
            "2023-1-1",
            "２０２３０１０１",
            None,
        )
    ),
    ({}, "dias_permanencia", 2),
    ({"dt_saida": "20240101"}, "dias_permanencia", 0),
    ({"dt_saida": ""}, "dias_permanencia", 0),
    ({}, "uf", "SP"),
    ({"munic_res": " 35"}, "uf", "SP"),
    ({"munic_res": "3"}, "uf", "RJ"),
    ({"munic_res": "990000"}, "uf", "RJ"),
    ({"munic_res": "990000", "munic_mov": None}, "uf", None),
    ({"munic_res": "990000"}, "municipio_codigo", "990000"),
    ({"munic_res": " "}, "municipio_codigo", "330455"),
    ({"proc_rea": " ", "proc_solic": "04"}, "procedimento_principal", "04"),
    *(
        ({"sexo": code}, "sexo", sex)
        for code, sex in {1: "M", 2: "F", 3: "F", 0: None, None: None}.items()
    ),
    ({"idade": 20, "cod_idade": 2}, "idade", 0),
    ({"idade": 11, "cod_idade": 3}, "idade", 0),
    ({"idade": 45, "cod_idade": None}, "idade", 45),
    ({"idade": 3, "cod_idade": 5}, "idade", 100),
    ({"idade": 104, "cod_idade": 5}, "idade", 104),
    ({"idade": None, "cod_idade": 5}, "idade", None),
    ({"idade": None, "cod_idade": 2}, "idade", None),
    *(
        ({"idade": age}, "faixa_etaria", age_band)
        for age, age_band in {
            -1: "0-4",
            4: "0-4",
            5: "5-9",
            19: "15-19",
            20: "20-29",
            79: "70-79",
            80: "80+",
        }.items()
    ),
    ({"idade": None}, "faixa_etaria", None),
    ({"val_tot": None}, "valor_aih", 0.0),
    ({"val_tot": Decimal("-5")}, "valor_aih", -5.0),
    *(({"morte": code}, "obito", code == 1) for code in (0, 1, 2, None)),
    ({}, "uti", False),
    ({"uti_mes_to": 1}, "uti", True),
    ({"marca_uti": 75}, "uti", True),
    ({"val_uti": Decimal("0.01")}, "uti", True),
    ({"uti_mes_to": -1, "marca_uti": 0}, "uti", False),
]


@pytest.fixture(scope="module")
def normalized(spark):
    raw_df = admissions(
        spark, ({**changes, "n_aih": repr(changes)} for changes, _, _ in CASES)
    )
    return {row.n_aih: row for row in normalize(raw_df.repartition(2)).collect()}


@pytest.mark.parametrize(("changes", "field", "expected"), CASES, ids=repr)
def test_normalization_rules(normalized, changes, field, expected):
    assert normalized[repr(changes)][field] == expected


def test_numeric_fields_are_parsed_from_strings(spark):
    string_schema = build_schema(**dict.fromkeys(RAW_ADMISSION_SCHEMA.names, STRING))
    rows = [
        {"idade": " 7 ", "val_tot": "12.30", "morte": "1"},
        {"idade": "1.5", "val_tot": "x", "morte": "yes"},
    ]
    raw_df = make_df(spark, string_schema, rows)
    for df in (raw_df, conform_admissions(raw_df)):
        assert_rows_equal(
            normalize(df).select("idade", "valor_aih", "obito"),
            [(7, 12.3, True), (None, 0.0, False)],
        )


def make_normalized_event(spark, **changes):
    numbered_df = admissions(spark, [changes]).withColumns(
        {"id": F.lit("abc"), "row_no": F.lit(3).cast("long")}
    )
    return to_events(
        numbered_df, Load("other.aih", cycle=2, last_sequence=10, sent_at=at(61.5))
    )


def test_event_includes_lineage_and_raw_row(spark):
    (event,) = make_normalized_event(spark, cnes=" 7 ").collect()
    assert list(event.asDict()) == EVENT_SCHEMA.names
    assert (event.source_table, event.replay_cycle, event.replay_sequence) == (
        "other.aih",
        2,
        13,
    )
    assert (event.emitido_em, event.cnes) == ("2024-01-01T00:01:01", "7")
    assert event.raw_aih.asDict() == make_admission(cnes=" 7 ", val_tot=100.5)


def test_renormalize_restores_corrupted_fields(spark):
    event_df = make_normalized_event(spark)
    corrupted_df = event_df.withColumns(
        {"uf": F.lit("sp"), "idade": F.lit(None).cast("int")}
    )
    missing_raw_df = make_df(spark, EVENT_SCHEMA, [{"id": "other"}])
    assert (
        renormalize(corrupted_df.union(missing_raw_df)).collect() == event_df.collect()
    )
