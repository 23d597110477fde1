import random
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    make_documents,
    collect_doc_ids,
    make_edge_case_documents,
    generate_text,
)
from wardflow.llm.quality import (
    DEFAULT_RULES,
    Rule,
    drop_low_quality,
    evaluate_quality,
    order_by_rejection_per_cost,
    plan_cascade,
)

# Deliberately low-quality texts, keyed by the first rule they fail. The None entry passes every rule.
TEXT_BY_REJECTION_REASON = {
    None: generate_text(1, 50),
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(1, 20)} {generate_text(2, 39)} {generate_text(1, 20)}",
    "odd_word_length": generate_text(1).replace(" ", "overlong "),
    "many_symbols": generate_text(1).replace(" ", "# ", 9),
    "repeated_lines": "\nOK\n".join(["", generate_text(1), "OK", "OK"]),
    "mostly_capitals": generate_text(1).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1060))),
}


def brute_force_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "a ",
        "b ",
        "é😀",
        "#|",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = [
        "",
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)),
    ]
    metric_names = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metrics_df = evaluate_quality(
        make_documents(spark, enumerate(texts)), [], metric_names
    )
    assert_rows_equal(
        metrics_df,
        (
            (doc_id, *brute_force_metrics(text), None)
            for doc_id, text in enumerate(texts)
        ),
    )


def test_reports_rejection_reasons_and_filters_regardless_of_rule_order(spark):
    docs = make_documents(spark, enumerate(TEXT_BY_REJECTION_REASON.values()))
    assert_rows_equal(
        evaluate_quality(docs, DEFAULT_RULES).drop("n_words"),
        enumerate(TEXT_BY_REJECTION_REASON),
    )
    assert collect_doc_ids(drop_low_quality(docs, DEFAULT_RULES[::-1])) == [0]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda doc: F.assert_true(doc["text"] != "short").isNotNull()
    )
    filtered_df = drop_low_quality(
        make_documents(spark, [(1, "short"), (2, generate_text(2))]),
        [DEFAULT_RULES[0], raising_rule],
    )
    assert not any(
        node in physical_plan(filtered_df) for node in ("Exchange", "Python")
    )
    assert collect_doc_ids(filtered_df) == [2]


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    costs = {"cheap": 1, "overlapping": 2, "dear": 10, "idle": 3}
    outcome_counts = {
        frozenset(["cheap", "overlapping"]): 50,
        frozenset(["dear"]): 100,
        frozenset(): 500,
    }
    assert order_by_rejection_per_cost(costs, outcome_counts) == [
        "cheap",
        "dear",
        "overlapping",
        "idle",
    ]


def test_rule_order_adapts_to_corpus(spark):
    uppercase_docs = make_documents(
        spark, ((n, generate_text(n).upper()) for n in range(300))
    )
    assert plan_cascade(uppercase_docs, sample_rows=50)[0].name == "mostly_capitals"


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs, plan_cascade(make_documents(spark, [])))
    assert (
        collect_doc_ids(filtered_df) == [4, 5, 5, 6, None]
        and filtered_df.columns == docs.columns
    )
    assert evaluate_quality(make_documents(spark, []), DEFAULT_RULES).count() == 0
