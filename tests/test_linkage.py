"""Test record linkage on a synthetic population with a ground-truth identity for every admission."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import admissions, raw_date_at_offset
from tests.compare import assert_tables_equal
from wardflow.models import linkage
from wardflow.models.linkage import link_patients
from wardflow.models.queries import probabilistic_patient_linkage
from wardflow.sources.warehouse import Warehouse

POPULATION_SIZE = 4000


def corrupt_digit(text, index):
    return f"{text[:index]}{int(text[index]) % 8 + 1}{text[index + 1 :]}"


# Errors injected into a person's identifying fields on readmission.
CORRUPTIONS = {
    "none": lambda person: {},
    "birth day": lambda person: {"nasc": corrupt_digit(person["nasc"], 7)},
    "birth year": lambda person: {"nasc": corrupt_digit(person["nasc"], 3)},
    "postcode": lambda person: {"cep": corrupt_digit(person["cep"], 6)},
    "sex": lambda person: {"sexo": 4 - person["sexo"]},
    "no sex": lambda person: {"sexo": 9},
    "no postcode": lambda person: {"cep": "99999999"},
    "no birth": lambda person: {"nasc": "19000101"},
}


def generate_population():
    rng = random.Random(9)
    for _ in range(POPULATION_SIZE):
        age = rng.randrange(90)
        municipality = rng.randrange(40)
        yield {
            "nasc": f"{2023 - age}{rng.randint(3, 12):02}{rng.randint(1, 28):02}",
            "idade": age,
            "sexo": rng.choice([1, 3]),
            "cep": f"{10 + municipality}{rng.randrange(10**6):06}",
            "munic_res": f"35{municipality:04}",
            "raca_cor": rng.randint(1, 5),
        }


@pytest.fixture(
    scope="module",
    params=[(), tuple(CORRUPTIONS), ("first", *CORRUPTIONS)],
    ids=["race", "race once", "no race"],
)
def linked(spark, request):
    rows = []
    for i, person in enumerate(generate_population()):
        rows.append(person | {"n_aih": str(i), "cbor": "first"})
        if i % 3 == 0:
            error = list(CORRUPTIONS)[i % len(CORRUPTIONS)]
            rows.append(
                person | CORRUPTIONS[error](person) | {"n_aih": str(i), "cbor": error}
            )
    same_postcode_residents = (
        {"nasc": raw_date_at_offset(-9000 - i), "cep": "01000000", "raca_cor": 1}
        for i in range(POPULATION_SIZE // 2)
    )
    rows += [
        resident | {"n_aih": f"resident {i}", "cbor": "resident"}
        for i, resident in enumerate(same_postcode_residents)
    ]
    rows.append({"nasc": None, "cep": " ", "n_aih": "nobody", "cbor": "nobody"})
    rows = [
        row | {"raca_cor": None} if row["cbor"] in request.param else row
        for row in rows
    ]
    return link_patients(admissions(spark, rows).repartition(4)).collect()


@pytest.mark.parametrize("error", CORRUPTIONS)
def test_links_readmissions_despite_corrupted_field(linked, error):
    original_ids = {row.n_aih: row.patient_id for row in linked if row.cbor == "first"}
    matches = [
        row.patient_id == original_ids[row.n_aih] for row in linked if row.cbor == error
    ]
    assert sum(matches) >= 0.95 * len(matches) > 0


def test_false_match_rate_is_low_despite_shared_postcode(linked):
    people_by_id = defaultdict(set)
    for row in linked:
        people_by_id[row.patient_id].add(row.n_aih)
    false_match_count = sum(
        len(people) for people in people_by_id.values() if len(people) > 1
    )
    assert false_match_count <= 0.005 * POPULATION_SIZE


def test_linkage_status_is_consistent_with_patient_id_and_match_probability(linked):
    assert [row.n_aih for row in linked if row.patient_id is None] == ["nobody"]
    assert all(
        (row.linkage == "unidentified") == (row.patient_id is None) for row in linked
    )
    assert all(
        (row.linkage == "linked") == (0.9 <= (row.match_probability or 0) <= 1)
        for row in linked
    )


def test_per_task_limit_bounds_partition_size_without_changing_links(
    spark, monkeypatch
):
    people = list(generate_population())[:1000]
    raw_df = admissions(
        spark,
        people + [person | CORRUPTIONS["birth day"](person) for person in people[:100]],
    )
    expected = link_patients(raw_df.select(*linkage.INPUT_COLUMNS)).toArrow()
    assert "linked" in expected["linkage"].to_pylist()
    partition_sizes = []
    checkpointed = linkage.checkpointed

    def checkpoint_spy(df):
        df = checkpointed(df)
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(linkage, "checkpointed", checkpoint_spy)
    monkeypatch.setattr(linkage, "_MOST_CLUES_PER_TASK", 1000)
    assert_tables_equal(
        link_patients(raw_df.select(*linkage.INPUT_COLUMNS)).toArrow(), expected
    )
    assert max(partition_sizes) <= 1100


def test_linkage_preserves_row_count_on_sample_data(spark, small_warehouse):
    expected_count = Warehouse(spark, small_warehouse).admissions().count()
    assert (
        probabilistic_patient_linkage(spark, small_warehouse).count() == expected_count
    )
