"""Query the serving tables and expire old speed layer rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import write_timestamp
from wardflow.plans.read_only import require_read_only
from wardflow.sources.keyed_table import KeyedTable
from wardflow.sources.serving import SERVING_LAYOUTS, ServingStore

DEFAULT_LIMIT = 50
MAX_LIMIT = 500
SPEED_ROW_TTL = timedelta(days=7)


class ViewReader:
    """Read-only access to serving tables by name."""

    def __init__(self, views: Mapping[str, DataFrame]):
        self._views = dict(views)

    @classmethod
    def of(cls, store: ServingStore) -> "ViewReader":
        """Create a reader over the current state of the store."""
        return cls({name: table.read() for name, table in store.tables.items()})

    def query(
        self,
        view_name: str,
        where: Column | str | None = None,
        columns: Sequence[str] = (),
        limit: int = DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return the first matching rows in key order (latest month or window first), numbered by `row_no`.

        `limit` is always clamped to [1, `MAX_LIMIT`]. A `where` given as a SQL string must not read any table.
        """
        if view_name not in self._views:
            raise ValueError(
                f"Unknown view {view_name!r}; choose from {sorted(self._views)}"
            )
        df = self._views[view_name]
        sort_cols = [key.column() for key in SERVING_LAYOUTS[view_name].order]
        if isinstance(where, str):
            require_read_only(df.sparkSession, f"SELECT (\n{where}\n)")
        page_df = (
            (df if where is None else df.filter(where))
            .orderBy(*sort_cols)
            .limit(_clamp_limit(limit))
        )
        return page_df.select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"),
            *(columns or df.columns),
        )

    def sql(self, statement: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
        """Run a SELECT over the views. The clamped `limit` applies even if the query has its own LIMIT.

        Other statement types, other tables, file access, scripts and Java method calls are rejected.
        """
        spark = next(iter(self._views.values())).sparkSession
        select_sql = "SELECT * FROM (\n" + statement.rstrip("; \t\r\n") + "\n)"
        require_read_only(spark, select_sql, self._views)
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in self._views
        )
        escaped_sql = select_sql.replace("{", "{{").replace("}", "}}")
        return spark.sql(f"WITH {ctes} {escaped_sql}", **self._views).limit(
            _clamp_limit(limit)
        )


def expire_speed_rows(
    speed_view: KeyedTable, now: datetime | None = None, ttl: timedelta = SPEED_ROW_TTL
) -> None:
    """Delete rows, including their map columns, that were last written at least `ttl` ago.

    Expiry is based on write time, not window time. Cassandra handles this natively through the table's TTL.
    """
    speed_view.retain(_is_within_ttl(ttl, now))


def expire_speed_log(
    speed_log: KeyedTable, now: datetime | None = None, ttl: timedelta = SPEED_ROW_TTL
) -> None:
    """Delete expired log entries, always keeping the latest so a restarted speed layer can resume from it."""
    (last_batch_no,) = speed_log.read().agg(F.max("batch_no")).first()
    speed_log.retain(_is_within_ttl(ttl, now) | (F.col("batch_no") == last_batch_no))


def _is_within_ttl(ttl: timedelta, now: datetime | None) -> Column:
    return F.unix_micros(write_timestamp(now)) - F.unix_micros(
        "processado_em"
    ) < ttl // timedelta(microseconds=1)


def _clamp_limit(limit: int) -> int:
    return min(max(limit, 1), MAX_LIMIT)
