"""Extract the main text of web pages by comparing each page with others from the same host."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import sanitize_text, flag_hot_keys
from wardflow.llm.tasks import prepare_python_workers
from wardflow.llm.web.wrapper import extract_articles
from wardflow.operators.lineage import stored
from wardflow.operators.lookup import Lookup

COHORT_PAGES = 32

_EXTRACTED_SCHEMA = "page_id long, url string, copy_of string, text string"


def extract_main_text(pages: DataFrame, cohort_size: int = COHORT_PAGES) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.

    Each host's pages are hashed into cohorts of about `cohort_size`, and each cohort induces a wrapper
    from all its pages. Pages are therefore shuffled and parsed once, a very large host is spread across all
    tasks, and the result is independent of input partitioning. A row with enough duplicates
    to fill a cohort is processed only once, and the result is joined back to its duplicates.

    Null or empty HTML yields empty text; malformed or long HTML is parsed in full. No template can be inferred
    for a host with one or two pages, so extraction relies only on markup and text length. Pages without a parsable
    URL are treated as one host. Each input row produces one output row, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns no rows.
    """
    prepare_python_workers(pages.sparkSession)
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html"),
        _url_host(),
    )
    rows, has_hot_keys = flag_hot_keys(
        rows.toDF("page_id", "url", "html", "host"), ["page_id", "url"], cohort_size
    )
    digest = F.sha2(F.to_json(F.struct("page_id", "url", "html")), 256)
    rows = rows.withColumn("copy_of", F.when(F.col("is_hot"), digest)).drop("is_hot")
    extracted = (
        _extract_deduplicated(rows, cohort_size)
        if has_hot_keys
        else _extract_by_cohort(rows, cohort_size)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _extract_deduplicated(rows: DataFrame, cohort_size: int) -> DataFrame:
    """Like `_extract_by_cohort`, but deduplicate rows with the same `copy_of` before the shuffle."""
    is_duplicate = F.col("copy_of").isNotNull()
    extracted = stored(
        _extract_by_cohort(
            rows.filter(~is_duplicate).union(rows.filter(is_duplicate).distinct()),
            cohort_size,
        )
    )
    text_lookup = Lookup(
        extracted.filter(is_duplicate).select("copy_of", "text"), "copy_of"
    )
    return extracted.filter(~is_duplicate).unionByName(
        text_lookup.join(rows.filter(is_duplicate).drop("html", "host"))
    )


def _extract_by_cohort(rows: DataFrame, cohort_size: int) -> DataFrame:
    large_hosts = (
        rows.groupBy("host")
        .agg(F.ceil(F.count("*") / cohort_size).alias("cohorts"))
        .filter("cohorts > 1")
    )
    cohort = F.zeroifnull(F.pmod(F.xxhash64("page_id", "url", "html"), "cohorts"))
    with_cohort = (
        Lookup(large_hosts, "host")
        .join(rows, "left")
        .select(*rows.columns, cohort.alias("cohort"))
    )
    return with_cohort.groupBy("host", "cohort").applyInArrow(
        _extract, _EXTRACTED_SCHEMA
    )


def _url_host() -> Column:
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.regexp_extract(F.lower(sanitize_text("url")), pattern, 1)


def _extract(cohort: pa.Table) -> pa.Table:
    texts = pa.array(extract_articles(cohort["html"].to_pylist()), cohort["html"].type)
    return cohort.select(["page_id", "url", "copy_of"]).append_column("text", texts)
