import json

import pytest

from tests.builders import admissions, at, make_event, make_df
from tests.compare import assert_rows_equal, to_tuples
from wardflow.operators.messages import decode_events, encode_events
from wardflow.operators.normalize import Load
from wardflow.plans.publish import build_admission_messages
from wardflow.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from wardflow.streaming.delivery import with_rejection_reason

NULL_FIELDS = (None, None, None, None)

# Synthetic cases, most deliberately invalid: (payload, expected (uf, idade, valor_aih, obito), rejection reason).
PAYLOADS = [
    (
        b'{"uf":"SP","cid_principal":"A","idade":3,"valor_aih":0,"obito":true}',
        ("SP", 3, 0.0, True),
        None,
    ),
    (
        b'{"uf":"","cid_principal":"","valor_aih":1e2,"extra":[{}]}',
        ("", None, 100.0, None),
        None,
    ),
    (
        b'{"idade":"x","obito":"true","uf":35,"cid_principal":"A","valor_aih":1}',
        ("35", None, 1.0, None),
        None,
    ),
    (b'{"idade":1.5,"uf":"SP"}', ("SP", None, None, None), "missing_diagnosis"),
    (b'{"idade":99999999999,"uf":"SP"}', ("SP", None, None, None), "missing_diagnosis"),
    (
        b'{"uf":"SP","cid_principal":"A","valor_aih":-0.01}',
        ("SP", None, -0.01, None),
        "invalid_amount",
    ),
    (
        b'{"uf":"SP","cid_principal":"A","valor_aih":"NaN"}',
        ("SP", None, None, None),
        "invalid_amount",
    ),
    (b'{"UF":"SP"}', NULL_FIELDS, "missing_state"),
    (b"{}", NULL_FIELDS, "missing_state"),
    *(
        (payload, NULL_FIELDS, "malformed_json")
        for payload in (
            None,
            b"",
            b" ",
            b"null",
            b"7",
            b"[]",
            b"\xff\xfe",
            b'{"uf":"SP"',
            b'{"uf":"SP","cnes":"12',
        )
    ),
]


@pytest.fixture(scope="module")
def judged(spark):
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, ({"msg_value": payload} for payload, _, _ in PAYLOADS)
    ).repartition(2)
    validated_df = with_rejection_reason(messages_df).select(
        "msg_value", "uf", "idade", "valor_aih", "obito", "reason"
    )
    return {
        payload: (tuple(fields), reason)
        for payload, *fields, reason in to_tuples(validated_df)
    }


@pytest.mark.parametrize(("payload", "fields", "reason"), PAYLOADS)
def test_decoding_and_validation(judged, payload, fields, reason):
    assert judged[payload] == (fields, reason)


def test_encode_decode_round_trip(spark):
    rows = [
        make_event(
            cid_descricao='Pneumonia "não"\n', raw_aih={"cbor": "\x01", "val_tot": 1e9}
        ),
        make_event(uf=None),
        {},
    ]
    events_df = make_df(spark, EVENT_SCHEMA, rows)
    assert (
        decode_events(encode_events(events_df), EVENT_SCHEMA.names, keep=[]).collect()
        == events_df.collect()
    )


def test_message_key_is_state_when_present(spark):
    events_df = make_df(spark, EVENT_SCHEMA, [{"uf": "SP"}, {"uf": ""}, {"uf": None}])
    assert_rows_equal(
        encode_events(events_df).select("msg_key"), [(b"SP",), (None,), (None,)]
    )


def test_payload_includes_null_fields_and_leaves_non_ascii_unescaped(spark):
    (message,) = build_admission_messages(
        admissions(spark, [{"cbor": "ação"}]), Load(sent_at=at(0))
    ).collect()
    payload = json.loads(message.msg_value)
    assert (len(payload), len(payload["raw_aih"])) == (22, 42)
    assert (payload["timestamp"], payload["cid_descricao"]) == (
        "2024-01-01T00:00:00",
        None,
    )
    assert "ação".encode() in message.msg_value
