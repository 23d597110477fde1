"""Check the analyses that avoid pairwise stay comparisons against brute-force references. All stays are synthetic."""

import random
from collections import Counter, namedtuple
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import admissions, raw_date_at_offset
from tests.compare import assert_rows_equal
from wardflow.analytics import diagnoses, facilities, patients

Stay = namedtuple("Stay", "cep cnes start end")

INVALID_PATIENT_OR_DATE_ROWS = [
    {"cep": "99999999"},
    {"sexo": 9},
    {"nasc": "19790230"},
    {"dt_saida": "20240101"},
]


@pytest.fixture(scope="module")
def stays():
    rng = random.Random(6)
    start_days = (rng.randrange(300) for _ in range(150))
    ceps = ["01000000"] * 6 + ["02000000", "03000000", "04000000"]
    return [
        Stay(rng.choice(ceps), rng.choice("ABC"), s, s + rng.choice([0, 0, 1, 2, 9]))
        for s in start_days
    ]


@pytest.fixture(scope="module")
def raw(spark, stays):
    rows = [
        {
            "cep": s.cep,
            "cnes": s.cnes,
            "dt_inter": raw_date_at_offset(s.start),
            "dt_saida": raw_date_at_offset(s.end),
            "n_aih": f"1{index:03}",
        }
        for index, s in enumerate(stays)
    ]
    invalid_rows = [
        row | {"n_aih": "000", "cnes": " "} for row in INVALID_PATIENT_OR_DATE_ROWS
    ]
    return admissions(spark, [*rows, *rows[:20], *invalid_rows])


def as_raw_date(column_name):
    return F.date_format(column_name, "yyyyMMdd")


def test_overlapping_stays(raw, stays):
    conflict_counts = Counter(
        a
        for a in set(stays)
        for b in set(stays)
        if a.cep == b.cep and a.cnes != b.cnes and a.start < b.end and b.start < a.end
    )
    overlaps_df = patients.overlapping_stays(raw)
    assert_rows_equal(
        overlaps_df.select(
            "cep",
            "cnes",
            as_raw_date("admitted"),
            as_raw_date("discharged"),
            "conflicts",
        ),
        (
            (
                s.cep,
                s.cnes,
                raw_date_at_offset(s.start),
                raw_date_at_offset(s.end),
                count,
            )
            for s, count in conflict_counts.items()
        ),
    )


def test_readmissions(raw, stays):
    discharge_counts = Counter(a.cnes for a in set(stays))
    readmission_counts = Counter(
        a.cnes
        for a in set(stays)
        if any(a.cep == b.cep and 2 <= b.start - a.end <= 30 for b in stays)
    )
    expected = [
        (cnes, 2024, count, readmission_counts[cnes], readmission_counts[cnes] / count)
        for cnes, count in discharge_counts.items()
    ]
    assert_rows_equal(patients.readmissions(raw), expected)


def test_care_episodes(raw, stays):
    episodes = [{index} for index in range(len(stays))]
    for (i, a), (j, b) in combinations(enumerate(stays), 2):
        if a.cep == b.cep and {a.start - b.end, b.start - a.end} & {0, 1}:
            merged = episodes[i] | episodes[j]
            for member in merged:
                episodes[member] = merged
    expected = [
        (f"1{index:03}", f"1{min(episode):03}", len(episode))
        for index, episode in enumerate(episodes)
    ]
    assert_rows_equal(patients.care_episodes(raw), expected)


def test_bed_census(raw, stays):
    occupied_beds = Counter(
        (s.cnes, raw_date_at_offset(night))
        for s in stays
        for night in range(s.start, s.end)
    )
    census_df = facilities.bed_census(raw).select(
        "cnes", as_raw_date("night"), "occupied_beds"
    )
    assert_rows_equal(
        census_df,
        ((*facility_night, count) for facility_night, count in occupied_beds.items()),
    )


def test_frequent_itemsets_finds_diagnosis_sets_of_any_size(spark):
    rng = random.Random(7)
    baskets = [rng.sample("ABCDEFG", rng.randrange(8)) for _ in range(40)]
    diagnosis_rows = (
        {f"diagsec{position}": code for position, code in enumerate(basket, 1)}
        for basket in baskets
    )
    raw_df = admissions(
        spark,
        (
            {"diag_princ": row.get("diagsec1"), "diag_secun": "0000", **row}
            for row in diagnosis_rows
        ),
    )
    itemset_counts = Counter(
        codes
        for basket in baskets
        for size in range(2, 8)
        for codes in combinations(sorted(basket), size)
    )
    expected = [
        (",".join(codes), len(codes), count, count / 40)
        for codes, count in itemset_counts.items()
        if count >= 3
    ]
    assert_rows_equal(diagnoses.frequent_itemsets(raw_df), expected)
