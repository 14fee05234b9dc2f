"""Change data capture (CDC) feeds, in which each row is a full post-change record and may be late or duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.columns import quoted
from centavo.sources.folders import Folder
from centavo.sources.scratch import materialize
from centavo.sources.tables import Layout, StoredTable

# Last write wins: changes to a record are ordered by update time, with ties broken by arrival order.
CHANGE_ORDER = ("updated_at", "update_id")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys in each task before the shuffle."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*map(quoted, df.columns))


def latest_per_key_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build view SQL for ``latest_per_key`` over ``{rows}``. Key columns come first and support predicate pushdown."""
    keys_sql = ", ".join(keys)
    latest = f"max_by(struct(* EXCEPT ({keys_sql})), struct({', '.join(order_by)}))"
    return f"SELECT {keys_sql}, latest.* FROM (SELECT {keys_sql}, {latest} AS latest FROM {{rows}} GROUP BY {keys_sql})"


class ChangeLog:
    """Tracks the latest change to each record across batches.

    Deletes are retained as tombstones, so that a late-arriving older change can't restore a deleted record.
    """

    def __init__(self, folder: Folder, key: str):
        self.key = key
        self._table = StoredTable(folder)

    def record_and_resolve(self, updates: DataFrame) -> DataFrame:
        """Append a batch and return, for each key in it, the latest change across all batches.

        Changes with a null key are ignored.
        """
        is_first_batch = not self._table.exists()
        layout = Layout(combined=latest_per_key_sql([self.key], CHANGE_ORDER))
        self._table.append(
            self._winners(updates), "The winning change of every record so far.", layout
        )
        stored_df = self._table.read()
        if is_first_batch:
            return stored_df
        return materialize(
            self._winners(
                stored_df.join(
                    updates.select(self.key).distinct(), self.key, "left_semi"
                )
            )
        )

    def _winners(self, updates: DataFrame) -> DataFrame:
        return latest_per_key(
            updates.where(F.col(self.key).isNotNull()), [self.key], CHANGE_ORDER
        )
