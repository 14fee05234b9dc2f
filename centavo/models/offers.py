"""Merchant recommendations for cashback offers, based on where similar users buy.

Users who have small merchants in common tend to live or shop in the same area. Label propagation on the user-merchant
graph detects these communities, and each user is offered the most popular merchants in theirs. Every step is linear in
the number of user-merchant pairs: there are no pairwise comparisons between users or between merchants.

The user, merchant and ranking tables compress so well that Spark underestimates their size and would broadcast them
even when they are too large, so they use sort-merge joins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.columns import integer_divide
from centavo.functions.dates import start_of_day
from centavo.functions.money import is_purchase
from centavo.operators.ranks import with_rank
from centavo.operators.skew import lookup_join, repeated_lookups
from centavo.sources.scratch import materialize

OFFERS_PER_USER = 5
PROPAGATION_PASSES = 2
# Added to a merchant's customer count, so that a merchant with one or two customers doesn't determine their community.
CUSTOMER_SMOOTHING = 20
# A merchant used by every user gets a score bonus equal to this many customers from the user's own community.
POPULARITY_WEIGHT = 5

# Sentinel ID for the community of all users. Real community IDs are non-negative hashes.
_GLOBAL_COMMUNITY = -1
_MAX_TIER_SIZE = 2**16


def merchant_offers(
    transactions: DataFrame, before: date, offers: int = OFFERS_PER_USER
) -> DataFrame:
    """Return the top-scoring unvisited merchants for each user with a purchase before the given date.

    A merchant's ``score`` is its customer count in the user's community, plus a small bonus for overall popularity.
    """
    visits = materialize(
        transactions.where(
            is_purchase() & (F.col("transaction_date") < start_of_day(before))
        )
        .dropna(subset=["user_id", "merchant_name"])
        .groupBy("user_id", "merchant_name")
        .agg(F.count("*").alias("purchases"))
    )
    merchants = materialize(
        visits.groupBy("merchant_name").agg(F.count("*").alias("customers"))
    )
    user_communities, community_sales = _propagate_communities(visits, merchants)
    rankings = _rank_merchants(community_sales, merchants, user_communities.count())

    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("score"), "merchant_name"
    )
    return (
        _generate_candidates(user_communities, rankings, offers)
        .join(visits.hint("merge"), ["user_id", "merchant_name"], "left_anti")
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("offer_rank"),
            "merchant_name",
            "score",
        )
        # Spark applies this limit per task before the shuffle, which avoids shuffling a user's full candidate list.
        .where(F.col("offer_rank") <= offers)
    )


def _propagate_communities(
    visits: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run label propagation from one community per merchant, and return user communities and sales by community."""
    initial_community = F.shiftrightunsigned(F.xxhash64("merchant_name"), 1).alias(
        "community"
    )
    labelled_merchants = merchants.select(
        "merchant_name", initial_community, _merchant_weight(F.col("customers"))
    )
    with repeated_lookups(
        visits, ["merchant_name"]
    ) as join_merchants, repeated_lookups(visits, ["user_id"]) as join_users:
        for _ in range(PROPAGATION_PASSES + 1):
            user_communities = materialize(
                _assign_user_communities(join_merchants(labelled_merchants))
            )
            community_sales = _sales_by_community(join_users(user_communities))
            labelled_merchants = _assign_merchant_communities(community_sales)
        return user_communities, materialize(community_sales)


def _assign_user_communities(visits: DataFrame) -> DataFrame:
    """Assign each user the ``community`` with the highest weighted purchase count, and count their ``merchants``."""
    return (
        visits.groupBy("user_id", "community")
        .agg(
            F.sum(F.col("purchases") * F.col("weight")).alias("weight"),
            F.count("*").alias("merchants"),
        )
        .groupBy("user_id")
        .agg(_top_community_by("weight"), F.sum("merchants").alias("merchants"))
    )


def _sales_by_community(visits: DataFrame) -> DataFrame:
    """Count ``customers`` and ``purchases`` per merchant and community."""
    return visits.groupBy("merchant_name", "community").agg(
        F.count("*").alias("customers"), F.sum("purchases").alias("purchases")
    )


def _assign_merchant_communities(community_sales: DataFrame) -> DataFrame:
    """Assign each merchant the ``community`` with the most purchases from it, and compute its ``weight``."""
    top_community_share = F.max("purchases") / F.sum("purchases")
    return community_sales.groupBy("merchant_name").agg(
        _top_community_by("purchases"),
        _merchant_weight(F.sum("customers"), top_community_share),
    )


def _top_community_by(metric_col: str) -> Column:
    return F.max_by("community", F.struct(metric_col, "community")).alias("community")


def _merchant_weight(
    customer_count: Column, top_community_share: Column | float = 1.0
) -> Column:
    """Return a merchant's propagation weight per purchase, as a decimal so that sums don't depend on row order."""
    return (
        (top_community_share / (customer_count + CUSTOMER_SMOOTHING))
        .cast("decimal(18,17)")
        .alias("weight")
    )


def _rank_merchants(
    community_sales: DataFrame, merchants: DataFrame, user_count: int
) -> DataFrame:
    """Compute each merchant's ``score`` and rank (``place``), both globally and in each community that uses it."""
    popularity = merchants.select(
        "merchant_name",
        (POPULARITY_WEIGHT * F.col("customers") / user_count).alias("score"),
    )
    community_scores = lookup_join(
        community_sales, popularity, ["merchant_name"], "inner", strategy="merge"
    ).select(
        "merchant_name",
        (F.col("customers") + F.col("score")).alias("score"),
        "community",
    )
    scores = community_scores.unionByName(
        popularity.withColumn("community", F.lit(_GLOBAL_COMMUNITY))
    )
    return with_rank(
        scores, ["community"], [F.desc("score"), F.asc("merchant_name")], "place"
    )


def _generate_candidates(
    user_communities: DataFrame, rankings: DataFrame, offers: int
) -> DataFrame:
    """Return each user's top merchants from the community and global rankings, keeping the higher ``score``.

    A user with n merchants has visited at most n of the candidates, so taking the top n + ``offers`` from each
    ranking gives the same offers as scanning it in full.
    """
    required_tiers = user_communities.select(
        "user_id",
        (F.col("merchants") + offers).alias("depth"),
        F.explode(F.array("community", F.lit(_GLOBAL_COMMUNITY))).alias("community"),
    ).withColumn("tier", F.explode(F.sequence(F.lit(1), _rank_tier("depth"))))
    tiered_rankings = materialize(rankings.withColumn("tier", _rank_tier("place")))
    return (
        lookup_join(
            required_tiers,
            tiered_rankings,
            ["community", "tier"],
            "inner",
            strategy="merge",
        )
        .where(F.col("place") <= F.col("depth"))
        .groupBy("user_id", "merchant_name")
        .agg(F.max("score").alias("score"))
    )


def _rank_tier(rank_col: str) -> Column:
    """Map a rank to its tier. Tier sizes double so that a user needs few tiers, but are capped to fit in one task."""
    bit_length = F.length(F.bin(F.least(rank_col, F.lit(_MAX_TIER_SIZE))))
    return bit_length + integer_divide(rank_col, F.lit(_MAX_TIER_SIZE))
