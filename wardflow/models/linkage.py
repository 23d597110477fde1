"""Probabilistic record linkage of a patient's admissions, tolerating one wrong or missing identifier.

An *identity* is a distinct birth date, sex and postal code. Each error type has a *blocking key*: the
identity without the erroneous field, split into a location (`place`) and a demographic (`person`)
component. Identities with the same key are either a true match or a chance collision. Following Fellegi
and Sunter (1969) loosely, the odds of a match are

    rate of that error type / expected number of non-matches with the same key,

and both are estimated from the data. Expected non-matches come from the frequencies of the two
components; the error rate is the agreement in excess of chance. The odds depend only on the key,
so per-key counts are sufficient and no pairwise record comparison is needed.

Each identity has about ten keys, so all fields are encoded as integers, the birth date as yyyyMMdd.
Most keys are unique and aggregation barely reduces the data, so the partition count scales with the key count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.admissions import age_years, postal_code, sex
from wardflow.functions.cleaning import trim_if_matches
from wardflow.functions.dates import floor_div, parse_raw_date
from wardflow.operators.graphs import connected_components
from wardflow.operators.lineage import checkpointed, checkpoint_with_metric
from wardflow.operators.lookup import Lookup
from wardflow.operators.projection import select_once
from wardflow.session import estimate_shuffle_partitions

# The raw columns that linkage reads. Any others are passed through.
INPUT_COLUMNS = (
    "nasc",
    "sexo",
    "cep",
    "munic_res",
    "raca_cor",
    "dt_inter",
    "idade",
    "cod_idade",
)
IDENTIFIERS = ("birth", "female", "postcode")

_CONTEXT_COLUMNS = ("municipality", "race", "year_from_age")
_BLOCKING_KEY_COLUMNS = ("error", "place", "person")
_LOCATION_KEY_COLUMNS = ["error", "place"]
_ROLES = ("seeking", "offering", "both")
_PLACEHOLDER_BIRTH = 19000101
_CROWDED_LOCATION_THRESHOLD = 0.1
_MIN_BLOCKING_KEYS_PER_TASK = 50_000
_MOST_CLUES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class _BlockingRule:
    """The blocking key for one error type. For a missing-field rule, `lacking` selects the identities missing it."""

    error: str
    place: Column
    person: Sequence[Column]
    lacking: Column | None = None


def link_patients(raw_df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Add a `patient_id`, linkage status and match probability to each raw row.

    `linkage` is 'linked' if the row's identity was matched to another, with `match_probability`;
    otherwise 'exact' for a complete identity and 'partial' for one with a missing field. A row missing
    two or more is 'unidentified' and gets a null id. Twins at the same address are indistinguishable.
    The id is an unsalted hash of an identity, so protect it like the PII it is derived from.
    """
    records_df = _with_identity(raw_df)
    field_aggs = (F.max(name).alias(name) for name in (*IDENTIFIERS, *_CONTEXT_COLUMNS))
    identities_df, identity_count = checkpoint_with_metric(
        records_df.dropna(subset="identity").groupBy("identity").agg(*field_aggs),
        F.count("*"),
    )
    num_partitions = _estimate_num_partitions(
        raw_df.sparkSession, identity_count * len(_build_blocking_rules())
    )
    edges_df = checkpointed(
        _build_match_edges(
            _generate_blocking_keys(
                identities_df.repartition(num_partitions, "identity")
            ),
            threshold,
            num_partitions,
        )
    )

    components_df = connected_components(edges_df).withColumnRenamed("node", "identity")
    canonical_id_lookup = Lookup(
        components_df.groupBy("component").agg(F.max("identity").alias("name")),
        "component",
    )
    probabilities_df = edges_df.groupBy(F.col("source").alias("identity")).agg(
        F.max("probability").alias("match_probability")
    )
    match_lookup = Lookup(
        canonical_id_lookup.join(components_df)
        .join(probabilities_df.hint("merge"), "identity")
        .drop("component"),
        "identity",
    )

    linkage_status = (
        F.when(F.col("identity").isNull(), "unidentified")
        .when(F.col("name").isNotNull(), "linked")
        .when(_is_complete(), "exact")
        .otherwise("partial")
    )
    patient_id = F.sha1(F.coalesce("name", "identity").cast("string"))
    return match_lookup.join(records_df, "left").select(
        *raw_df.columns,
        patient_id.alias("patient_id"),
        linkage_status.alias("linkage"),
        "match_probability",
    )


def _with_identity(raw_df: DataFrame) -> DataFrame:
    """Add the identifiers and `identity`: their concatenated digits, or a negative hash if one is missing."""
    birth_date = parse_raw_date("nasc")
    parsed_df = select_once(
        raw_df,
        "*",
        birth=F.year(birth_date) * 10_000
        + F.month(birth_date) * 100
        + F.day(birth_date),
        female=(sex() == "F").cast("int"),
        postcode=postal_code().cast("int"),
        municipality=trim_if_matches("munic_res", "[0-9]{6}").cast("int"),
        race=F.col("raca_cor"),
        year_from_age=F.year(parse_raw_date("dt_inter")) - age_years().cast("long"),
    ).withColumn("birth", F.nullif("birth", F.lit(_PLACEHOLDER_BIRTH)))

    null_count = sum(F.col(name).isNull().cast("int") for name in IDENTIFIERS)
    packed_id = (F.col("birth").cast("long") * 10 + F.col("female")) * 10**8 + F.col(
        "postcode"
    )
    # Two identifiers alone match too many people, so an incomplete identity also hashes the context columns.
    hashed_id = F.xxhash64(
        *(F.coalesce(name, F.lit(-1)) for name in (*IDENTIFIERS, *_CONTEXT_COLUMNS))
    )
    identity = F.when(null_count == 0, packed_id).when(
        null_count == 1, -1 - F.shiftrightunsigned(hashed_id, 1)
    )
    return parsed_df.withColumn("identity", identity)


def _is_complete() -> Column:
    return F.col("identity") > 0


def _build_blocking_rules() -> list[_BlockingRule]:
    birth, female, postcode = map(F.col, IDENTIFIERS)

    def mask_digits(number: Column, offset: int, num_digits: int) -> Column:
        """Zero out `num_digits` digits, starting `offset` digits from the right."""
        return number - number % 10 ** (offset + num_digits) + number % 10**offset

    def birth_year(offset: int) -> Column:
        return F.coalesce(floor_div(birth, 10_000) + offset, "year_from_age")

    return [
        _BlockingRule("wrong day", postcode, [mask_digits(birth, 0, 2), female]),
        _BlockingRule("wrong month", postcode, [mask_digits(birth, 2, 2), female]),
        _BlockingRule("wrong year", postcode, [mask_digits(birth, 4, 4), female]),
        *(
            _BlockingRule(
                f"wrong postcode {pair}",
                mask_digits(postcode, 2 * pair, 2),
                [birth, female],
            )
            for pair in range(4)
        ),
        _BlockingRule("wrong sex", postcode, [birth]),
        _BlockingRule("no sex", postcode, [birth], lacking=female.isNull()),
        _BlockingRule(
            "no postcode",
            F.col("municipality"),
            [birth, female],
            lacking=postcode.isNull(),
        ),
        # Admission year minus age is the birth year, or the year after if admitted before the birthday.
        _BlockingRule(
            "no birth", postcode, [birth_year(0), female], lacking=birth.isNull()
        ),
        _BlockingRule(
            "no birth", postcode, [birth_year(1), female], lacking=F.lit(False)
        ),
    ]


def _generate_blocking_keys(identities_df: DataFrame) -> DataFrame:
    """Explode each identity into one key per applicable rule, as a probe (`seeking`), a candidate (`offering`) or both.

    Race is excluded from the keys: it is too often missing or inconsistent between admissions.
    """
    rules = _build_blocking_rules()
    is_complete = _is_complete()
    error_types = [rule.error for rule in rules]
    columns = {"error": [], "place": [], "person": [], "seeking": []}
    for rule in rules:
        has_person_fields = sum(rule.person, F.lit(0).cast("long")).isNotNull()
        columns["error"].append(F.lit(error_types.index(rule.error)))
        columns["place"].append(rule.place)
        columns["person"].append(F.when(has_person_fields, F.xxhash64(*rule.person)))
        columns["seeking"].append(is_complete if rule.lacking is None else rule.lacking)
    blocking_keys = F.inline(
        F.arrays_zip(*(F.array(*values) for values in columns.values()))
    ).alias(*columns)
    return (
        identities_df.select("identity", is_complete.alias("offering"), blocking_keys)
        .filter("place IS NOT NULL AND person IS NOT NULL AND (seeking OR offering)")
        .withColumn("both", F.col("seeking") & F.col("offering"))
    )


def _estimate_num_partitions(spark: SparkSession, clues: int) -> int:
    """Return enough partitions to bound task memory for `clues` blocking keys, even if the session's setting is lower."""
    return max(
        estimate_shuffle_partitions(spark, clues, _MIN_BLOCKING_KEYS_PER_TASK),
        math.ceil(clues / _MOST_CLUES_PER_TASK),
    )


def _build_match_edges(
    clues: DataFrame, threshold: float, num_partitions: int
) -> DataFrame:
    """For each block that meets `threshold`, return an edge from every member to its smallest complete identity."""
    role_counts = (F.count_if(role).alias(role) for role in _ROLES)
    blocks_df = checkpointed(
        clues.repartition(num_partitions, *_BLOCKING_KEY_COLUMNS)
        .groupBy(*_BLOCKING_KEY_COLUMNS)
        .agg(*role_counts)
    )
    # There are nearly as many locations as blocks. The range of birth dates bounds `person` cardinality and blocks per location.
    location_counts_df = checkpointed(
        _aggregate_pair_counts(
            blocks_df.repartition(num_partitions, *_LOCATION_KEY_COLUMNS), "place"
        ).filter(_pairs() > 0)
    )
    person_counts_df = checkpointed(
        _aggregate_pair_counts(blocks_df, "person").filter(_pairs() > 0)
    )

    # An incomplete identity with multiple candidates stays unlinked to avoid merging different people.
    candidate_blocks_df = blocks_df.filter(
        (_pairs() > 0) & ((F.col("both") > 0) | (F.col("offering") == 1))
    ).select(*_BLOCKING_KEY_COLUMNS)
    expected_non_matches = F.col("at_place") * F.col("alike") / F.col("population")
    location_candidates_df = location_counts_df.select(
        *_LOCATION_KEY_COLUMNS, _candidate_count().alias("at_place")
    ).repartition(num_partitions, *_LOCATION_KEY_COLUMNS)
    matched_blocks_df = (
        candidate_blocks_df.repartition(num_partitions, *_LOCATION_KEY_COLUMNS)
        .join(location_candidates_df.hint("merge"), _LOCATION_KEY_COLUMNS)
        .join(
            person_counts_df.select(
                "error", "person", _candidate_count().alias("alike")
            ).hint("merge"),
            ["error", "person"],
        )
        .join(
            F.broadcast(
                _estimate_error_rates(blocks_df, location_counts_df, person_counts_df)
            ),
            "error",
        )
        .select(
            *_BLOCKING_KEY_COLUMNS,
            (F.col("rate") / (F.col("rate") + expected_non_matches)).alias(
                "probability"
            ),
        )
        .filter(F.col("probability") >= threshold)
    )
    members_df = checkpointed(
        Lookup(matched_blocks_df, *_BLOCKING_KEY_COLUMNS).join(clues)
    )
    targets_df = (
        members_df.filter("offering")
        .groupBy(*_BLOCKING_KEY_COLUMNS)
        .agg(F.min("identity").alias("target"))
    )
    return (
        Lookup(targets_df, *_BLOCKING_KEY_COLUMNS)
        .join(members_df)
        .select(F.col("identity").alias("source"), "target", "probability")
    )


def _estimate_error_rates(
    blocks_df: DataFrame, places: DataFrame, person_counts_df: DataFrame
) -> DataFrame:
    """Estimate each error type's rate as the agreeing pairs in excess of chance, per probe identity.

    Crowded locations are excluded. Their pairs would dominate the estimate, and residents of a barracks
    or a care home are more similar than chance predicts.
    """
    totals_df = (
        blocks_df.groupBy("error")
        .agg(*_role_sums())
        .join(
            person_counts_df.groupBy("error").agg(F.sum(_pairs()).alias("alike")),
            "error",
        )
        .select("error", F.try_divide("alike", _pairs()), "seeking", "offering")
        .toDF("error", "chance", "seekers", "population")
    )
    is_crowded = _candidate_count() * F.col("chance") > _CROWDED_LOCATION_THRESHOLD
    excess_pairs = F.sum(
        F.when(~is_crowded, F.col("agreeing") - _pairs() * F.col("chance"))
    )
    probe_count = F.col("seekers") - F.sum(
        F.when(is_crowded, F.col("seeking")).otherwise(0)
    )
    rate = F.greatest(F.try_divide(excess_pairs, probe_count), F.lit(0.0)).alias("rate")
    return (
        places.join(F.broadcast(totals_df), "error")
        .groupBy("error", "seekers", "population")
        .agg(rate)
    )


def _aggregate_pair_counts(blocks_df: DataFrame, key_col: str) -> DataFrame:
    return blocks_df.groupBy("error", key_col).agg(
        F.sum(_pairs()).alias("agreeing"), *_role_sums()
    )


def _role_sums() -> list[Column]:
    return [F.sum(role).alias(role) for role in _ROLES]


def _candidate_count() -> Column:
    """Return the number of candidates in a group for each probe identity, excluding itself."""
    return F.col("offering") - F.signum("both")


def _pairs() -> Column:
    """Return the number of ordered (probe, candidate) pairs in a group, excluding self-pairs."""
    return F.col("seeking").cast("double") * F.col("offering") - F.col("both")
