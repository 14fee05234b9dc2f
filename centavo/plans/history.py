"""User attribute history as a type 2 slowly changing dimension (SCD2) with validity periods."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import start_of_day
from centavo.operators.changes import latest_per_key
from centavo.operators.skew import HotKeys
from centavo.operators.timelines import Nearest, Timeline
from centavo.plans.lineage import with_lineage
from centavo.plans.silver import deduplicate_users
from centavo.sources.warehouse import Warehouse

USER_HISTORY = "gold.dim_users_history"

TRACKED_ATTRIBUTES = ("income_range", "occupation", "device")
# Raw profiles have no timestamp, so they are treated as valid from this date.
MIN_VALID_FROM = date(1900, 1, 1)


def build_user_history(
    users: DataFrame,
    updates: DataFrame,
    attributes: tuple[str, ...] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Build the history from silver users and their updates, with one row per user and period of unchanged attributes.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for an open period. A deletion closes the period.
    """
    initial_versions = deduplicate_users(users, *attributes).withColumns(
        {
            "updated_at": start_of_day(MIN_VALID_FROM),
            "update_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
    )
    updated_versions = updates.where(F.col("user_id").isNotNull()).select(
        *initial_versions.columns
    )
    versions = latest_per_key(
        initial_versions.unionByName(updated_versions),
        ["user_id", "updated_at"],
        ["update_id"],
    )

    timeline = Timeline(
        ["user_id"], ["updated_at"], HotKeys(updated_versions, ["user_id"])
    )
    state = F.struct("is_deleted", *attributes)
    state_changes = timeline.look_back(versions, previous=Nearest(state)).where(
        ~state.eqNullSafe(F.col("previous"))
    )
    return (
        timeline.look_ahead(
            state_changes.drop("previous"), valid_to=Nearest(F.col("updated_at"))
        )
        .where(~F.col("is_deleted"))
        .select(
            "user_id",
            F.col("updated_at").alias("valid_from"),
            "valid_to",
            *attributes,
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def load_user_history(
    warehouse: Warehouse, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Overwrite the history table and return the stored rows. ``users`` is the snapshot before any of the updates."""
    comment = "Income range, occupation and device of each user as validity periods."
    return warehouse.replace(
        USER_HISTORY, with_lineage(build_user_history(users, updates), "gold"), comment
    )
