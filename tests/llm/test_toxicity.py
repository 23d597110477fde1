"""Tests for the toxicity classifier. All toxic texts are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    make_documents,
    collect_doc_ids,
    make_edge_case_documents,
    generate_text,
)
from wardflow.llm.toxicity.features import extract_text_features
from wardflow.llm.toxicity.model import train_toxicity
from wardflow.llm.toxicity.spelling import normalize_words

# Synthetic test data: invented insults that appear in no lexicon, plus some English ones.
INSULTS = [["zorgblat", "zorgwix", "prumf"], ["idiot", "moron", "loser"]]


def generate_synthetic_text(doc_id):
    """Generate a document's text, inserting insults if its ID is a multiple of five."""
    words = generate_text(doc_id, 40 + doc_id % 90).split()
    rng = random.Random(doc_id)
    if doc_id % 5 == 0:
        for insult in rng.choices(INSULTS[doc_id % 2], k=3):
            words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(1, None), (None, 1), (2, 7), (5, 1), (9999, 1)]
    labels_df = make_labels(
        spark, [*((i, int(i % 5 == 0)) for i in range(500)), *edge_case_labels]
    )
    return train_toxicity(
        make_documents(spark, ((i, generate_synthetic_text(i)) for i in range(500))),
        labels_df,
        max_rows=400,
    )


def test_normalizes_obfuscated_words():
    normalized = normalize_words(
        pa.array(
            ["1.D.1.O.T!!", "$tuuupid", "(Loser),", "worthless", "2024", "***", "ÉTÉ"]
        )
    )
    assert normalized.plain.to_pylist() == [
        "idiot",
        "stupid",
        "loser",
        "worthless",
        "2o2a",
        "",
        "été",
    ]
    assert normalized.obfuscated.tolist() == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_features_are_per_document_rates():
    texts = pa.array(
        ["YOU 1diot, go away!!", "it is you", "idiot a b c d e you zorgs", ""]
    )
    features = extract_text_features(texts, {"zorg*": 0.9})
    assert features["insult_density"].tolist() == [1 / 4, 0, 1 / 8, 0]
    assert features["aimed_density"].tolist() == [1 / 4, 0, 1 / 8, 0]
    assert features["strongest_term"].tolist() == [0, 0, 0.9, 0]
    rate_features = (
        "capitals_rate",
        "punctuation_rate",
        "exclamation_rate",
        "obfuscation_rate",
    )
    assert [features[name][0] for name in rate_features] == [1 / 4, 3 / 4, 2 / 4, 1 / 4]


def test_classifies_unseen_documents_with_calibrated_scores(spark, model):
    scores = dict(
        model.score(
            make_documents(
                spark, ((i, generate_synthetic_text(i)) for i in range(1000, 1500))
            )
        ).collect()
    )
    assert (
        sum((score >= 0.3) == (doc_id % 5 == 0) for doc_id, score in scores.items())
        >= 495
    )
    assert sum(scores.values()) == pytest.approx(100, abs=5)


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark)
    filtered_df = model.drop_toxic(docs_df)
    assert physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)
    assert (
        collect_doc_ids(filtered_df) == collect_doc_ids(docs_df)
        and filtered_df.columns == docs_df.columns
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs_df).collect())
    obfuscated_text = f"{generate_text(1)} 1d10t m.o.r.o.n looooser"
    assert collect_doc_ids(
        model.drop_toxic(
            make_documents(spark, [(1, obfuscated_text), (2, generate_text(1))])
        )
    ) == [2]
    assert model.score(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_documents(spark, [(1, "a"), (2, None)])
    assert_rows_equal(
        train_toxicity(docs_df, make_labels(spark, labels)).score(docs_df),
        [(1, score), (2, score)],
    )


def test_trains_on_small_edge_case_dataset(spark):
    model = train_toxicity(
        make_edge_case_documents(spark),
        make_labels(spark, [(1, 0), (3, 0), (5, 1), (6, 0)]),
    )
    assert 0 <= model.score(make_documents(spark, [(1, "a")])).first().score <= 1
