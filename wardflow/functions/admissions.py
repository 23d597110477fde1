"""Column expressions that decode the coded fields of raw admissions."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.cleaning import (
    ColumnOrName,
    as_amount,
    as_int,
    stripped,
    map_values,
    trim_to_null,
    trim_if_matches,
)
from wardflow.functions.dates import parse_raw_date
from wardflow.schemas import NESTED_ADMISSION_SCHEMA

States = Mapping[str, str]

# Brazilian states, keyed by the first two digits of the municipality code.
STATE_BY_PREFIX: States = {
    "11": "RO",
    "12": "AC",
    "13": "AM",
    "14": "RR",
    "15": "PA",
    "16": "AP",
    "17": "TO",
    "21": "MA",
    "22": "PI",
    "23": "CE",
    "24": "RN",
    "25": "PB",
    "26": "PE",
    "27": "AL",
    "28": "SE",
    "29": "BA",
    "31": "MG",
    "32": "ES",
    "33": "RJ",
    "35": "SP",
    "41": "PR",
    "42": "SC",
    "43": "RS",
    "50": "MS",
    "51": "MT",
    "52": "GO",
    "53": "DF",
}

# Inclusive upper bound of each age band. The oldest band is open-ended.
AGE_BANDS = {
    "0-4": 4,
    "5-9": 9,
    "10-14": 14,
    "15-19": 19,
    "20-29": 29,
    "30-39": 39,
    "40-49": 49,
    "50-59": 59,
    "60-69": 69,
    "70-79": 79,
}
OLDEST_BAND = "80+"

# Age unit codes used in `cod_idade`.
AGE_IN_DAYS, AGE_IN_MONTHS, AGE_PAST_100 = 2, 3, 5

SECONDARY_DIAGNOSIS_COLUMNS = (
    "diag_secun",
    *(f"diagsec{slot}" for slot in range(1, 10)),
)


def state_from_municipality(municipality_code: ColumnOrName, states: States) -> Column:
    """Return the state for a municipality code, or null if the prefix is unknown."""
    return map_values(F.substring(stripped(municipality_code), 1, 2), states)


def resolve_state(states: States) -> Column:
    """Return the state of residence, falling back to the facility's state if unknown."""
    return F.coalesce(
        state_from_municipality("munic_res", states),
        state_from_municipality("munic_mov", states),
    )


def known_municipality(code: ColumnOrName, states: States) -> Column:
    """Return the trimmed code if it has six digits and a known state prefix, otherwise null."""
    prefixes = "|".join(map(re.escape, states)) or "(?!)"
    return trim_if_matches(code, f"(?={prefixes})[0-9]{{6}}")


def municipality() -> Column:
    """Return the unvalidated municipality of residence, falling back to the facility's if blank."""
    return F.coalesce(trim_to_null("munic_res"), trim_to_null("munic_mov"))


def main_procedure() -> Column:
    """Return the performed procedure, falling back to the requested procedure if blank."""
    return F.coalesce(trim_to_null("proc_rea"), trim_to_null("proc_solic"))


def diagnosis_group() -> Column:
    """Return the three-character category of the primary diagnosis."""
    return F.substring(trim_to_null("diag_princ"), 1, 3)


def diagnosis_codes(*columns: str) -> Column:
    """Return the distinct codes in the columns, excluding nulls, blanks and the '0000' placeholder."""
    codes = F.array(*map(stripped, columns))
    return F.array_except(codes, F.array(F.lit(None), F.lit(""), F.lit("0000")))


def sex() -> Column:
    """Decode sex as 'M', 'F' or null. The source has two codes for female."""
    code = as_int("sexo")
    return F.when(code == 1, "M").when(code.isin(2, 3), "F")


def age_years() -> Column:
    """Return the age in years: 0 if recorded in days or months, and at least 100 for centenarians."""
    age, unit = as_int("idade"), as_int("cod_idade")
    is_infant = age.isNotNull() & unit.isin(AGE_IN_DAYS, AGE_IN_MONTHS)
    return (
        F.when(is_infant, 0)
        .when((unit == AGE_PAST_100) & (age < 100), 100)
        .otherwise(age)
    )


def age_band(age: Column) -> Column:
    """Bucket an age into a band from '0-4' (including negative ages) to '80+'. Null ages stay null."""
    band = F.when(age > max(AGE_BANDS.values()), OLDEST_BAND)
    for label, max_age in AGE_BANDS.items():
        band = band.when(age <= max_age, label)
    return band


def stay_days() -> Column:
    """Return the days from admission to discharge: null if a date is invalid, negative if they are reversed."""
    return F.datediff(parse_raw_date("dt_saida"), parse_raw_date("dt_inter"))


def length_of_stay() -> Column:
    """Return the length of stay reported in events, with null or negative values replaced by 0."""
    return F.greatest(stay_days(), F.lit(0))


def died() -> Column:
    """Return whether the admission ended in death. Never null."""
    return as_int("morte").eqNullSafe(1)


def used_intensive_care() -> Column:
    """Return whether ICU days, an ICU type or an ICU charge were billed. Never null."""
    return (
        F.greatest(as_int("uti_mes_to"), as_int("marca_uti"), as_amount("val_uti")) > 0
    )


def authorization(column: ColumnOrName = "n_aih") -> Column:
    """Return the trimmed authorization number, or null if it is blank or the all-zero placeholder."""
    trimmed = stripped(column)
    return F.when(trimmed.rlike("[^0]"), trimmed)


def postal_code() -> Column:
    """Return the eight-digit postal code, or null if it is malformed or the all-nine placeholder."""
    return trim_if_matches("cep", "(?!9{8})[0-9]{8}")


def admission_struct() -> Column:
    """Pack all raw columns, without cleaning, into the struct nested in an event."""
    field_exprs = (
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in NESTED_ADMISSION_SCHEMA
    )
    return F.expr(f"struct({', '.join(field_exprs)})")
