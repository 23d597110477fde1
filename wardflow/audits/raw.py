"""Data quality checks on the raw table, for issues that normalization would mask with defaults."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.admissions import (
    STATE_BY_PREFIX,
    States,
    authorization,
    sex,
    resolve_state,
    state_from_municipality,
)
from wardflow.functions.cleaning import as_amount, trim_to_null
from wardflow.functions.dates import parse_raw_date
from wardflow.functions.events import money_sum
from wardflow.functions.identity import row_fingerprint
from wardflow.operators.lookup import Lookup
from wardflow.operators.projection import select_once


def date_span(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the min and max admission date per group, as strings so that placeholder values stay visible."""
    admission_date = trim_to_null("dt_inter")
    date_counts = raw.groupBy(*by, "dt_inter").count()
    return date_counts.groupBy(*by).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(admission_date.isNotNull(), F.col("count")).otherwise(0)).alias(
            "filled_rows"
        ),
        F.min(admission_date).alias("first_dt_inter"),
        F.max(admission_date).alias("last_dt_inter"),
    )


def state_resolution(raw: DataFrame, states: States = STATE_BY_PREFIX) -> DataFrame:
    """Count admissions whose state is resolved from the residence, from the facility or not at all.

    `unknown_residence` counts those whose event will have a municipality outside its state.
    """
    residence_state = state_from_municipality("munic_res", states)
    facility_state = state_from_municipality("munic_mov", states)
    basis = (
        F.when(residence_state.isNotNull(), "residence")
        .when(facility_state.isNotNull(), "facility")
        .otherwise("none")
    )
    is_unknown_residence = (
        trim_to_null("munic_res").isNotNull() & residence_state.isNull()
    )
    return raw.groupBy(resolve_state(states).alias("uf"), basis.alias("basis")).agg(
        F.count("*").alias("admissions"),
        F.count_if(is_unknown_residence).alias("unknown_residence"),
    )


def quality_profile(raw: DataFrame, states: States = STATE_BY_PREFIX) -> DataFrame:
    """Count the rows that fail each data quality check per billing year. A row can fail several checks."""
    admission_date = parse_raw_date("dt_inter")
    discharge_date = parse_raw_date("dt_saida")
    failure_conditions = {
        "bad_admission_date": admission_date.isNull(),
        "bad_discharge_date": discharge_date.isNull(),
        "reversed_dates": discharge_date < admission_date,
        "no_state": resolve_state(states).isNull(),
        "no_diagnosis": trim_to_null("diag_princ").isNull(),
        "no_sex": sex().isNull(),
        "no_age": F.col("idade").isNull(),
        "no_amount": F.col("val_tot").isNull(),
        "negative_amount": F.col("val_tot") < 0,
        "amount_mismatch": F.col("val_sh") + F.col("val_sp") != F.col("val_tot"),
    }
    return raw.groupBy("ano_cmpt").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        )
    )


def repeated_authorizations(raw: DataFrame) -> DataFrame:
    """Classify authorizations with multiple rows as exact duplicates, rebillings or continued stays.

    Most authorization numbers are unique and are filtered out by a count. The rest are aggregated by
    version and then by period, so no step has to hold all the rows of one authorization.
    """
    counts = select_once(raw, n_aih=authorization()).dropna().groupBy("n_aih").count()
    duplicate_keys = Lookup(counts.filter(F.col("count") > 1).drop("count"), "n_aih")
    bills = raw.select(
        authorization().alias("n_aih"),
        "dt_inter",
        "dt_saida",
        "val_tot",
        row_fingerprint().alias("version"),
    )
    versions = (
        duplicate_keys.join(bills, "left_semi")
        .groupBy("n_aih", "dt_inter", "dt_saida", "version")
        .agg(
            F.count("*").alias("row_count"),
            money_sum(as_amount("val_tot")).alias("total_valor"),
        )
    )
    row_count = F.sum("row_count").alias("row_count")
    total_amount = money_sum("total_valor").alias("total_valor")
    periods = versions.groupBy("n_aih", "dt_inter", "dt_saida").agg(
        row_count, F.count("*").alias("versions"), total_amount
    )
    kind = (
        F.when(F.sum("versions") == 1, "copy")
        .when(F.count("*") == 1, "rebilled")
        .otherwise("continued")
    )
    return periods.groupBy("n_aih").agg(
        row_count,
        F.sum("versions").alias("versions"),
        F.count("*").alias("periods"),
        kind.alias("kind"),
        total_amount,
    )
