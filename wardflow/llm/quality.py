"""Quality filtering as a rule cascade: evaluation stops at the first rule that rejects a document.

Rule costs vary a hundredfold, and selectivity varies by corpus. Both are therefore measured on a
sample, and the rule with the most rejections per second runs first (Hellerstein and Stonebraker,
"Predicate migration", 1993). The order affects run time, never which documents are kept. Everything
runs in the JVM, and the documents aren't shuffled.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import let, select_doc_text, with_row_struct
from wardflow.llm.text_measures import build_text_metrics
from wardflow.operators.lineage import stored
from wardflow.operators.projection import select_once

log = logging.getLogger(__name__)

Measures = Mapping[str, Column]

SAMPLE_ROWS = 2000

# Differences between job times below this are noise.
_MIN_COST_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named rejection condition on a document's `text` and its metrics from `build_text_metrics`."""

    name: str
    rejects: Callable[[Measures], Column]


def _mean_word_length(doc: Measures) -> Column:
    return F.try_divide(doc["word_chars"], doc["n_words"])


BASE_RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 50),
    Rule("repeated_phrases", lambda doc: 2 * doc["n_repeat_words"] > doc["n_words"]),
)

# Word length and symbol limits follow Rae et al., "Scaling language models", 2021. Prose is well within all limits.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda doc: ~let(_mean_word_length(doc), lambda mean: mean.between(3, 10)),
    ),
    Rule("many_symbols", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    Rule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    Rule("mostly_capitals", lambda doc: doc["n_capitals"] > 3 * doc["n_words"]),
    Rule("mostly_digits", lambda doc: doc["n_digits"] > 2 * doc["n_words"]),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """Order the rules to minimize evaluation cost on a random sample of about `sample_rows` documents."""
    sample, metrics = _with_measures(
        select_doc_text(docs).sample(
            min(1.0, sample_rows / max(docs.count(), 1)), seed=0
        )
    )
    sample = stored(sample.hint("rebalance"))
    conditions = {rule.name: rule.rejects(metrics) for rule in rules}
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    failure_counts = {
        frozenset(names): count
        for names, count in sample.groupBy(failed_rules).count().collect()
    }

    scan_seconds = _time_expression(sample, F.octet_length("text"))
    costs = {
        name: max(_time_expression(sample, condition) - scan_seconds, _MIN_COST_SECONDS)
        for name, condition in conditions.items()
    }
    order = order_by_rejection_per_cost(costs, failure_counts)
    log.info(
        "Quality rules and their seconds on the sample: %s",
        {name: round(costs[name], 3) for name in order},
    )
    return sorted(rules, key=lambda rule: order.index(rule.name))


def order_by_rejection_per_cost(
    costs: Mapping[str, float], failure_counts: Mapping[frozenset[str], int]
) -> list[str]:
    """Order rule names by rejections per unit cost, given how many documents fail each set of rules.

    A rule's rejections count only documents that pass all earlier rules. Ties go to the cheaper rule.
    """
    order: list[str] = []

    def rejections_per_cost(name: str) -> float:
        return (
            sum(
                n
                for failed_rules, n in failure_counts.items()
                if name in failed_rules and failed_rules.isdisjoint(order)
            )
            / costs[name]
        )

    while remaining := sorted(
        (name for name in costs if name not in order), key=costs.get
    ):
        order.append(max(remaining, key=rejections_per_cost))
    return order


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, the metrics in `report` and `rejected_by` (first failed rule, or null).

    Reported metrics are computed for all documents; other metrics only for documents that reach a rule using them.

    Null text is treated as empty and has no words, so the default rules reject it. Long text is measured in full.
    Each row is evaluated independently, including duplicates and rows with a null id. Other columns are ignored,
    and empty input returns no rows.
    """
    metric_names = dict.fromkeys(["n_words", *report])
    df, metrics = _with_measures(select_doc_text(docs), *metric_names)
    return df.select(
        "doc_id",
        *metric_names,
        _first_rejection_reason(cascade, metrics).alias("rejected_by"),
    )


def drop_low_quality(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the rows that `evaluate_quality` doesn't reject, with all columns unchanged."""
    df, metrics = _with_measures(with_row_struct(docs))
    return df.filter(_first_rejection_reason(cascade, metrics).isNull()).select("row.*")


def _with_measures(df: DataFrame, *metric_names: str) -> tuple[DataFrame, Measures]:
    """Add `n_words` (needed by nearly all rules) and the named metrics; return the result and all metric expressions."""
    metrics = {"text": F.col("text"), **build_text_metrics(F.col("text"))}
    precomputed = {name: metrics[name] for name in ("n_words", *metric_names)}
    return select_once(df, "*", **precomputed), metrics | {
        name: F.col(name) for name in precomputed
    }


def _first_rejection_reason(cascade: Sequence[Rule], metrics: Measures) -> Column:
    """Return the first failed rule's name. Spark's `coalesce` evaluates in order and stops at the first non-null."""
    return F.coalesce(
        *(F.when(rule.rejects(metrics), rule.name) for rule in cascade),
        F.lit(None).cast("string"),
    )


def _time_expression(sample: DataFrame, column: Column) -> float:
    start = time.perf_counter()
    sample.select(column).write.save(format="noop", mode="append")
    return time.perf_counter() - start
