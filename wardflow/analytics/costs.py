"""Quantiles and outliers of billed amounts. Only positive amounts are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.admissions import (
    STATE_BY_PREFIX,
    States,
    main_procedure,
    resolve_state,
)
from wardflow.operators.lookup import Lookup
from wardflow.operators.projection import select_once
from wardflow.operators.quantiles import exact_percentiles
from wardflow.schemas import MONEY


def cost_quantiles(
    raw_df: DataFrame, states: States = STATE_BY_PREFIX, accuracy: int = 1000
) -> DataFrame:
    """Approximate p50, p90 and p99 costs per state and billing year, with rank error at most 1 / `accuracy`."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        F.col("val_tot").cast("double"), list(quantiles.values()), accuracy
    )
    return (
        raw_df.filter(F.col("val_tot") > 0)
        .groupBy(resolve_state(states).alias("uf"), "ano_cmpt")
        .agg(
            F.count("*").alias("admissions"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def cost_outliers(
    raw_df: DataFrame, iqr_multiplier: int = 3, min_admissions: int = 20
) -> DataFrame:
    """Return admissions whose cost exceeds Q3 + `iqr_multiplier` * IQR for their procedure.

    Quartiles are exact. Procedures with fewer than `min_admissions` admissions are excluded.
    """
    proc_col = "procedimento_principal"
    cents = F.col("cents")
    df = select_once(
        raw_df.filter(F.col("val_tot") > 0),
        "n_aih",
        "cnes",
        "val_tot",
        **{proc_col: main_procedure()}
    )
    costs_df = df.withColumn(
        "cents", F.rint(F.col("val_tot").cast("double") * 100).cast("long")
    )
    histogram_df = costs_df.dropna(subset=proc_col).groupBy(proc_col, cents).count()
    quartiles_df = exact_percentiles(
        histogram_df, [proc_col], "cents", {"q1": 25, "q3": 75}
    )
    q1, q3 = F.col("q1"), F.col("q3")
    return (
        Lookup(quartiles_df.filter(F.col("count") >= min_admissions), proc_col)
        .join(costs_df)
        .filter(cents > q3 + iqr_multiplier * (q3 - q1))
        .withColumns(
            {
                name: (F.col(name).cast("decimal(14,0)") / 100).cast(MONEY)
                for name in ("q1", "q3")
            }
        )
        .select("n_aih", "cnes", proc_col, "val_tot", q1, q3)
    )
