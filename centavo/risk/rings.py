"""Detect rings of accounts that share phone numbers or emails, a common pattern in incentive abuse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import total
from centavo.functions.phones import has_full_length
from centavo.operators.components import connected_components
from centavo.operators.skew import lookup_join
from centavo.sources.scratch import materialize


def account_links(users: DataFrame) -> DataFrame:
    """Link users of a shared contact to its lowest user ID (``first_user``): one edge per user, not per pair."""
    # Phone numbers contain only digits and emails contain an '@', so they can share a column without colliding.
    phone, email = F.col("phone"), F.col("email")
    valid_contacts = F.array(
        F.when(has_full_length(phone), phone), F.when(email.contains("@"), email)
    )
    contacts = materialize(
        users.select("user_id", F.explode(valid_contacts).alias("contact")).dropna()
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .where(F.col("first_user") < F.col("last_user"))
    )
    return lookup_join(contacts, shared_contacts, ["contact"], "inner").select(
        "user_id", "first_user"
    )


def account_rings(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each linked user with the ID, size and total cashback of their ring (connected component)."""
    components = connected_components(account_links(users), "user_id", "first_user")
    members = components.select(
        F.col("node").alias("user_id"), F.col("component").alias("ring_id")
    )
    cashback_by_user = transactions.groupBy("user_id").agg(
        F.sum("cashback").alias("cashback")
    )
    rings = (
        members.join(cashback_by_user, "user_id", "left")
        .groupBy("ring_id")
        .agg(F.count("*").alias("ring_size"), total("cashback").alias("ring_cashback"))
    )
    return lookup_join(members, rings, ["ring_id"], "inner").select(
        "user_id", *rings.columns
    )
