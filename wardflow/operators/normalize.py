"""Normalization of raw admissions into events."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import admissions
from wardflow.functions.admissions import STATE_BY_PREFIX, States
from wardflow.functions.cleaning import as_amount, trim_to_null
from wardflow.functions.dates import format_event_date, parse_raw_date
from wardflow.schemas import EVENT_SCHEMA


@dataclass(frozen=True)
class Load:
    """Metadata for one producer run over its source table. Sequence numbers start after `last_sequence`."""

    source_table: str = "public.aih"
    cycle: int = 1
    last_sequence: int = 0
    sent_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def event_rules(states: States) -> dict[str, Column]:
    """Return expressions for the event fields derived solely from raw columns."""
    age = admissions.age_years()
    return {
        "uf": admissions.resolve_state(states),
        "municipio_codigo": admissions.municipality(),
        "cnes": trim_to_null("cnes"),
        "cid_principal": trim_to_null("diag_princ"),
        "sexo": admissions.sex(),
        "faixa_etaria": admissions.age_band(age),
        "idade": age,
        "data_internacao": format_event_date(parse_raw_date("dt_inter")),
        "data_alta": format_event_date(parse_raw_date("dt_saida")),
        "dias_permanencia": admissions.length_of_stay(),
        "valor_aih": as_amount("val_tot"),
        "obito": admissions.died(),
        "uti": admissions.used_intensive_care(),
        "procedimento_principal": admissions.main_procedure(),
    }


def normalize(raw_df: DataFrame, states: States = STATE_BY_PREFIX) -> DataFrame:
    """Clean and cast each raw row, leaving its authorization number unchanged."""
    return raw_df.select(
        "n_aih", *(rule.alias(name) for name, rule in event_rules(states).items())
    )


def renormalize(events: DataFrame, states: States = STATE_BY_PREFIX) -> DataFrame:
    """Recompute all derived fields from each event's raw record, dropping events that have none."""
    rules = event_rules(states)
    passthrough_cols = (name for name in events.columns if name not in rules)
    flattened_df = events.filter(F.col("raw_aih").isNotNull()).select(
        *passthrough_cols, "raw_aih.*"
    )
    return flattened_df.withColumns(rules).select(*events.columns)


def to_events(
    numbered_df: DataFrame,
    load: Load,
    states: States = STATE_BY_PREFIX,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build full events from raw rows with a record `id` and a per-load `row_no`, retaining the `keep` columns."""
    null_string = F.lit(None).cast("string")
    fields = {
        **event_rules(states),
        "id": F.col("id"),
        "emitido_em": F.lit(f"{load.sent_at.astimezone(UTC):%Y-%m-%dT%H:%M:%S}"),
        "cid_descricao": null_string,
        "carater_internacao": null_string,
        "source_table": F.lit(load.source_table),
        "replay_sequence": F.col("row_no") + load.last_sequence,
        "replay_cycle": F.lit(load.cycle),
        "raw_aih": admissions.admission_struct(),
    }
    return numbered_df.select(
        *(fields[name].alias(name) for name in EVENT_SCHEMA.names), *keep
    )
