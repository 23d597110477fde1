"""Filtering, sorting and limiting the raw admissions of a load."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from wardflow.operators.numbering import (
    RowBuckets,
    SortKey,
    take_first_rows,
    number_rows,
    sort_keys,
)
from wardflow.schemas import RAW_ADMISSION_SCHEMA

DEFAULT_ORDER = "ano_cmpt,mes_cmpt,dt_inter,dt_saida,n_aih"


@dataclass(frozen=True)
class Selection:
    """Filters, sort order and row limits for raw admissions. Arguments are validated before any data is read.

    All bounds are optional and inclusive. Dates are `yyyyMMdd` and compared as strings, allowing pushdown
    to the source. An empty `order` uses the default order, and None preserves the source order. The
    smaller of `limit` (per load) and `total` (overall) applies, and 0 means unlimited.
    """

    start_year: int | None = None
    end_year: int | None = None
    start_date: str | None = None
    end_date: str | None = None
    order: str | None = DEFAULT_ORDER
    limit: int = 0
    total: int = 0

    def __post_init__(self) -> None:
        for bound in (self.start_date, self.end_date):
            if bound is not None and not re.fullmatch("[0-9]{8}", bound):
                raise ValueError(
                    f"A date bound must be eight digits (yyyyMMdd), not {bound!r}"
                )
        if min(self.limit, self.total) < 0:
            raise ValueError("A cap cannot be negative")
        self.sort_keys()

    def sort_keys(self) -> list[SortKey]:
        if self.order is None:
            return []
        return sort_keys(self.order, RAW_ADMISSION_SCHEMA.names) or sort_keys(
            DEFAULT_ORDER, RAW_ADMISSION_SCHEMA.names
        )

    def condition(self) -> str:
        """Return the bounds as a SQL predicate valid in both Spark and databases. Nulls fail any bound on their column."""
        bounds = {
            "ano_cmpt >= {:d}": self.start_year,
            "ano_cmpt <= {:d}": self.end_year,
            "dt_inter >= '{}'": self.start_date,
            "dt_inter <= '{}'": self.end_date,
        }
        return (
            " AND ".join(
                template.format(bound)
                for template, bound in bounds.items()
                if bound is not None
            )
            or "1 = 1"
        )

    def filter(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows within the bounds."""
        return raw_df.filter(self.condition())

    @property
    def cap(self) -> int | None:
        return min(filter(None, (self.limit, self.total)), default=None)

    def number(
        self, df: DataFrame, lanes: RowBuckets | None = None, **tie_breakers: Column
    ) -> DataFrame:
        """Add `row_no` in sort order and the `tie_breakers` as columns, applying the row limit if set."""
        if self.cap:
            return take_first_rows(
                df, self.sort_keys(), self.cap, lanes, **tie_breakers
            )
        return number_rows(df, self.sort_keys(), lanes=lanes, **tie_breakers)
