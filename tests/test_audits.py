"""Test the audits on small synthetic inputs with hand-computed results, covering ties, nulls and thresholds."""

from datetime import date
from decimal import Decimal

from tests.builders import admissions, at, make_event, make_df, message
from tests.compare import assert_rows_equal
from wardflow.audits import archive, raw, topic, views
from wardflow.operators.deduplicate import deduplicated_monthly_totals
from wardflow.schemas import ARCHIVED_EVENT_SCHEMA, MESSAGE_SCHEMA
from wardflow.sources.serving import BATCH_VIEW
from wardflow.streaming.delivery import recover_dead_letters, with_rejection_reason


def events(spark, *overrides):
    return make_df(
        spark, ARCHIVED_EVENT_SCHEMA, (make_event(**override) for override in overrides)
    )


def messages(spark, *rows):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        ({"kafka_offset": offset} | row for offset, row in enumerate(rows)),
    )


def test_date_span_compares_trimmed_strings_and_skips_blanks(spark):
    rows = [
        {"dt_inter": text} for text in (" 20241301", "00000000", "20240101", " ", None)
    ]
    spans_df = raw.date_span(
        admissions(spark, [*rows, {"dt_inter": "", "mes_cmpt": None}]), ["mes_cmpt"]
    )
    assert_rows_equal(
        spans_df, [(3, 5, 3, "00000000", "20241301"), (None, 1, 0, None, None)]
    )


def test_state_resolution_falls_back_from_residence_to_facility(spark):
    df = admissions(
        spark,
        [
            {},
            {"munic_res": "990000"},
            {"munic_res": " "},
            {"munic_res": "3", "munic_mov": None},
        ],
    )
    assert_rows_equal(
        raw.state_resolution(df),
        [("SP", "residence", 1, 0), ("RJ", "facility", 2, 1), (None, "none", 1, 1)],
    )


def test_quality_profile_counts_each_violation_and_null_is_not_a_mismatch(spark):
    invalid_rows = [
        {"dt_inter": "20230229", "sexo": 9, "idade": None},
        {
            "dt_saida": "20240227",
            "diag_princ": " ",
            "val_tot": None,
            "val_sh": Decimal(1),
            "val_sp": Decimal(1),
        },
        {
            "dt_saida": "20240228",
            "val_tot": Decimal(0),
            "munic_res": None,
            "munic_mov": "99",
        },
        {"val_tot": Decimal("-0.01"), "val_sh": Decimal(0), "val_sp": Decimal(0)},
    ]
    assert_rows_equal(
        raw.quality_profile(admissions(spark, invalid_rows)),
        [(2024, 4, 1, 0, 1, 1, 1, 1, 1, 1, 1, 1)],
    )


def test_classifies_repeated_authorizations_as_copy_rebilled_or_continued(spark):
    rows = [
        {"n_aih": number}
        for number in ("1", "1", "2", "3", "4", "000", "000", None, None)
    ]
    rows += [{"n_aih": " 2", "val_tot": None}, {"n_aih": "3", "dt_saida": None}]
    expected = [
        ("1", 2, 1, 1, "copy", 201.0),
        ("2", 2, 2, 1, "rebilled", 100.5),
        ("3", 2, 2, 2, "continued", 201.0),
    ]
    assert_rows_equal(raw.repeated_authorizations(admissions(spark, rows)), expected)


def test_message_exactly_at_lateness_threshold_is_not_late(spark):
    rows = [
        (0, 5, at(200), None, b"abc"),
        (0, 6, at(200)),
        (0, 9, at(80)),
        (0, 100_000, at(79.5)),
        (1, 0, at(0)),
    ]
    expected = [
        (0, 4, 0.8, 3, 5, 100_000, 99_992, 2, 1, 120.5),
        (1, 1, 0.2, 0, 0, 0, 0, 0, 0, 0.0),
    ]
    assert_rows_equal(
        topic.partition_health(make_df(spark, MESSAGE_SCHEMA, rows)), expected
    )


def test_field_drift_reports_unknown_and_mistyped_fields_for_json_objects_only(spark):
    payloads = [
        b'{"uf": "SP", "UF": [1]}',
        b'{"uf": null, "raw_aih": {"a": 1}}',
        b'{"uf": "", "idade": 1.5}',
    ]
    # Synthetic test data: a non-object payload and malformed JSON.
    payloads += [b"[1]", b"{"]
    drift_df = topic.field_drift(
        messages(
            spark,
            *(
                message(n) | {"msg_value": payload}
                for n, payload in enumerate(payloads)
            ),
        )
    )
    expected = [
        ("uf", "string", True, 2, at(0), at(2)),
        ("uf", "null", True, 1, at(1), at(1)),
        ("UF", "array", False, 1, at(0), at(0)),
        ("raw_aih", "object", True, 1, at(1), at(1)),
        ("idade", "number", True, 1, at(2), at(2)),
    ]
    assert_rows_equal(drift_df, expected)


def test_unarchived_message_is_lost_up_to_last_ingestion_and_pending_after(spark):
    messages_df = messages(
        spark,
        message(0),
        message(10, timestamp="again"),
        message(10.001, id="b"),
        message(id=None),
    )
    findings_df = topic.unarchived_messages(
        messages_df, events(spark, {"ingestao_timestamp": at(10)})
    )
    assert_rows_equal(
        findings_df.select("kafka_offset", "finding"), [(1, "lost"), (2, "pending")]
    )


def test_sequence_gaps_assumes_each_source_starts_at_one(spark):
    sequences = [
        ("a", 3),
        ("a", 3),
        ("a", 4),
        ("a", 50_000),
        ("a", None),
        ("b", 1),
        ("b", -5),
        (None, 9),
    ]
    df = events(
        spark,
        *(
            {"source_table": source, "replay_sequence": sequence}
            for source, sequence in sequences
        ),
    )
    assert_rows_equal(
        archive.sequence_gaps(df), [("a", 1, 2, 2), ("a", 5, 49_999, 49_995)]
    )


def test_latency_percentiles_are_not_interpolated(spark):
    rows = [
        {"emitido_em": "2024-01-01T00:00:10", "ingestao_timestamp": at(second)}
        for second in (9, 10, 12.5, 70)
    ]
    latency_df = archive.ingestion_latency(
        events(spark, *rows, {"emitido_em": "never", "ingestao_timestamp": at(0)})
    )
    assert_rows_equal(latency_df, [(date(2024, 1, 1), 4, 1, 0.0, 60.0, 60.0, 60.0)])


def test_mismatched_field_is_repairable_when_stored_as_null(spark):
    nested_rows = [
        {"uf": uf, "raw_aih": {"munic_res": "355030"}} for uf in ("SP", "sp", None)
    ]
    changes_df = archive.renormalization_changes(
        events(spark, *nested_rows, {"uf": None})
    )
    assert_rows_equal(
        changes_df.filter("field_name IN ('uf', 'sexo')"),
        [(None, "uf", 3, 2, 1), (None, "sexo", 3, 0, 0)],
    )


def test_facility_sample_selects_lowest_ids_and_weights_sum_to_population(spark):
    large_facility_rows = [
        {"cnes": "large", "id": f"{number:04}"} for number in range(151)
    ]
    sample_df = archive.facility_sample(
        events(spark, *large_facility_rows, *[{"cnes": "small"}] * 2, {"cnes": None})
    )
    assert_rows_equal(
        sample_df,
        [
            *(("large", f"{n:04}", n + 1, 151, 37.75) for n in range(4)),
            ("small", "a1", 1, 1, 1.0),
        ],
    )


def test_layer_disagreement_attributes_event_to_first_violated_rule(spark):
    rows = [{"valor_aih": 0.0, "cid_principal": ""}, {"valor_aih": None}]
    rows.append({"cid_principal": None, "valor_aih": -4.0, "obito": True})
    assert_rows_equal(
        views.layer_disagreement(events(spark, *rows)),
        [("SP", 2023, 5, 3, 1, 0, 1, 1, 1, -4.0)],
    )


def test_view_drift_flags_stored_null_total_as_outdated(spark):
    stored_df = make_df(
        spark,
        BATCH_VIEW.schema,
        [("SP", 2023, 5, 1, 0), ("RJ", 2023, 5, 1, None), ("BA", 2023, 5, 0, 0)],
    )
    drift_df = views.view_drift(
        events(spark, *({"uf": uf} for uf in ("SP", "RJ", "MG", None))), stored_df
    )
    expected = {"SP": "same", "RJ": "outdated", "MG": "missing", "BA": "orphan"}
    assert_rows_equal(drift_df.select("uf", "finding"), expected.items())


def test_deduplication_keeps_latest_record_and_all_events_with_null_id(spark):
    duplicates = [
        {"ingestao_timestamp": at(1), "replay_sequence": n, "valor_aih": float(n)}
        for n in (1, 2)
    ]
    df = events(
        spark,
        {"ingestao_timestamp": at(0), "uf": "RJ"},
        *duplicates,
        *[{"id": None}] * 2,
    )
    assert_rows_equal(
        deduplicated_monthly_totals(df), [("SP", 2023, 5, 3, 0, 22.0, 2.0, 2)]
    )


def test_recovers_only_dead_letters_with_valid_raw_row(spark):
    valid_raw_row = {"munic_res": "330455", "diag_princ": "A09 "}
    messages_df = messages(
        spark,
        message(uf=None, raw_aih=valid_raw_row),
        message(uf=None, raw_aih={}),
        message(uf=None),
        message(),
    )
    recovered_df = recover_dead_letters(
        with_rejection_reason(messages_df).dropna(subset="reason")
    )
    actual_df = recovered_df.select(
        "kafka_offset", "reason", "uf", "cid_principal", "valor_aih"
    )
    assert_rows_equal(actual_df, [(0, "missing_state", "RJ", "A09", 0.0)])
