import hashlib
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_admission, admissions
from tests.compare import assert_rows_equal
from wardflow.functions.identity import record_id, row_fingerprint
from wardflow.schemas import RAW_ADMISSION_SCHEMA
from wardflow.sources.warehouse import Warehouse

# Synthetic strings that exercise JSON serialization edge cases.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "null",
    '"',
    "\\",
    "\\u001F",
    "\\\x1f",
    "[x]",
    "a\tb\n",
    "\x00\x0b\x7f",
    "São 🏥",
    "\u2028",
    "</>",
]
EDGE_CASE_AMOUNTS = [
    "0.00",
    "0.01",
    "-0.10",
    "100.00",
    "12.50",
    "12345678.90",
    "9999999999.99",
    "-1000000000.00",
]

TEXTS = st.none() | st.text(max_size=6) | st.text('"\\u01F\x1f', max_size=8)
AMOUNTS = st.none() | st.decimals(-9_999_999_999, 9_999_999_999, places=2)
FIELD_OVERRIDES = st.fixed_dictionaries(
    {"cbor": TEXTS, "etnia": TEXTS, "val_sh": AMOUNTS, "idade": st.integers(-999, 999)}
)


def assert_ids_match_json_hash(spark, changes):
    json_rows = (
        json.dumps(
            make_admission(**change), sort_keys=True, ensure_ascii=False, default=float
        )
        for change in changes
    )
    expected = [
        (hashlib.sha1(json_row.encode()).hexdigest(),) for json_row in json_rows
    ]
    assert_rows_equal(
        admissions(spark, changes).repartition(2).select(record_id()), expected
    )


def test_record_id_matches_json_hash_for_edge_cases(spark):
    changes = [
        *({"cbor": text} for text in EDGE_CASE_TEXTS),
        *({"val_tot": Decimal(amount)} for amount in EDGE_CASE_AMOUNTS),
    ]
    assert_ids_match_json_hash(
        spark, [*changes, dict.fromkeys(RAW_ADMISSION_SCHEMA.names)]
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(changes=st.lists(FIELD_OVERRIDES, min_size=30, max_size=30))
def test_record_id_matches_json_hash_for_generated_rows(spark, changes):
    assert_ids_match_json_hash(spark, changes)


def test_record_id_matches_archived_ids(spark, small_warehouse):
    archived_df = (
        Warehouse(spark, small_warehouse).events().dropna(subset=["id", "raw_aih"])
    )
    raw_df = archived_df.select(
        "id", F.col("raw_aih").cast(RAW_ADMISSION_SCHEMA)
    ).select("id", "raw_aih.*")
    assert_rows_equal(raw_df.select(record_id() == F.col("id")).distinct(), [(True,)])


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    changes = [
        {},
        {},
        {"diagsec1": ""},
        {"diagsec1": "A"},
        {"diagsec2": "A"},
        {"diagsec2": "A "},
    ]
    assert admissions(spark, changes).select(row_fingerprint()).distinct().count() == 5
