"""Propagate risk from confirmed fraud through the user-merchant graph using personalised PageRank.

After n iterations with damping d, a node's score is (1 - d) * (w_0 + ... + w_(n-1)) + w_n, where w_k is the share of
the seed risk that reaches it in exactly k damped steps. The graph is bipartite and all seeds are users, so w_k is on
users for even k and on merchants for odd k. Tracking w_k therefore traverses each edge once per iteration, not twice.
"""

from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.operators.skew import lookup_join, repeated_lookups
from centavo.operators.unions import union_all
from centavo.risk.fraud import latest_verdicts
from centavo.sources.scratch import materialize

DAMPING = 0.85
ITERATIONS = 10


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute a ``risk_score`` for every user and merchant in the transaction graph. The scores sum to 1.

    The seeds are users with a confirmed fraudulent transaction. If there are no seeds, all scores are 0.
    """
    if iterations < 1:
        raise ValueError("Risk needs at least one iteration to reach the merchants")
    valid_transactions = transactions.dropna(subset=["user_id", "merchant_name"])
    edges = materialize(
        valid_transactions.select("user_id", "merchant_name").distinct()
    )
    frontier = _seeded_users(valid_transactions, edges, reviews)
    retained_risk = []
    contribution = (damping * F.col("risk") / F.col("neighbours")).alias("portion")

    with repeated_lookups(edges, ["user_id"]) as by_user, repeated_lookups(
        edges, ["merchant_name"]
    ) as by_merchant:
        directions = [
            (by_user, "user_id", "merchant_name"),
            (by_merchant, "merchant_name", "user_id"),
        ]
        for join_edges, source, target in islice(cycle(directions), iterations):
            retained_risk.append(
                frontier.withColumn("risk", (1 - damping) * F.col("risk"))
            )
            frontier = materialize(
                join_edges(frontier.select(source, contribution))
                .groupBy(target)
                .agg(F.count("*").alias("neighbours"), F.sum("portion").alias("risk"))
            )

    node_kind = F.when(F.col("user_id").isNotNull(), "user").otherwise("merchant")
    return (
        union_all([*retained_risk, frontier])
        .groupBy(node_kind.alias("node_kind"), "user_id", "merchant_name")
        .agg(F.sum("risk").alias("risk_score"))
    )


def _seeded_users(
    transactions: DataFrame, edges: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each user's degree (``neighbours``) and initial ``risk``, with a total of 1 split evenly among seeds."""
    confirmed_fraud = latest_verdicts(reviews).where("is_fraud")
    seeds = lookup_join(
        transactions.select("transaction_id", "user_id"),
        confirmed_fraud,
        ["transaction_id"],
        "inner",
    )
    users = materialize(
        union_all([edges, seeds])
        .groupBy("user_id")
        .agg(
            F.count("merchant_name").alias("neighbours"),
            F.bool_or("is_fraud").alias("is_seed"),
        )
    )
    seed_risk = 1 / max(users.where("is_seed").count(), 1)
    return users.select(
        "user_id",
        "neighbours",
        F.when(F.col("is_seed"), seed_risk).otherwise(0.0).alias("risk"),
    )
