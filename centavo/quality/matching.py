"""Fuzzy matching of user-entered states and personal names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.text import normalize_letters
from centavo.operators.similarity import find_similar_pairs
from centavo.operators.skew import lookup_join
from centavo.session import shuffle_partitions
from centavo.sources.scratch import materialize

# Target number of ids per salt bucket when pairing users who share a name and birth date.
IDS_PER_PORTION = 500


def propose_state_codes(raw_users: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Propose a state code for each distinct ``estado`` value, ignoring case, accents, spaces and punctuation.

    ``match_kind`` is, in order of precedence, 'code', 'name' or 'near' (edit distance 1 from a state name).
    It is 'ambiguous' if several states match equally well, and 'none' if no state matches.
    """
    spellings = (
        raw_users.dropna(subset=["estado"])
        .groupBy("estado")
        .agg(F.count("*").alias("user_rows"))
        .withColumn("folded", normalize_letters("estado"))
        .withColumn("length", F.length("folded"))
    )
    # Use length as a blocking key, so each spelling is only compared with states it could match.
    candidate_lengths = F.array_union(
        F.array(F.length("code")),
        F.sequence(F.length("name") - 1, F.length("name") + 1),
    )
    states = state_regions.select(
        "uf",
        normalize_letters("uf").alias("code"),
        normalize_letters("state_name").alias("name"),
    )
    candidates = lookup_join(
        spellings, states.withColumn("length", F.explode(candidate_lengths)), ["length"]
    )

    match_conditions = {
        "code": F.col("folded") == F.col("code"),
        "name": F.col("folded") == F.col("name"),
        "near": F.levenshtein("folded", "name", 1) == 1,
    }
    match_exprs = (
        F.when(
            F.count_if(cond) == 1,
            F.struct(
                F.max(F.when(cond, F.col("uf"))).alias("uf"), F.lit(kind).alias("kind")
            ),
        ).when(
            F.count_if(cond) > 1,
            F.struct(F.lit(None).alias("uf"), F.lit("ambiguous").alias("kind")),
        )
        for kind, cond in match_conditions.items()
    )
    return (
        candidates.groupBy("estado", "user_rows")
        .agg(F.coalesce(*match_exprs).alias("match"))
        .select(
            "estado",
            "match.uf",
            F.coalesce("match.kind", F.lit("none")).alias("match_kind"),
            "user_rows",
        )
    )


def find_duplicate_users(users: DataFrame) -> DataFrame:
    """Return user id pairs with the same birth date and names within edit distance 2, with their minimum distance.

    Matching runs on distinct names, regardless of how many ids share each. Matches are then expanded to id pairs.
    """
    user_names = materialize(
        users.select(
            "user_id",
            F.col("birth_date").alias("block"),
            normalize_letters("name").alias("text"),
        )
        .dropna()
        .where(F.col("text") != "")
        .distinct()
    )
    name_counts = materialize(
        user_names.groupBy("block", "text").agg(F.count("*").alias("ids"))
    )
    exact_matches = name_counts.where(F.col("ids") > 1).select(
        "block", "text", F.col("text").alias("other_text"), F.lit(0).alias("distance")
    )
    matches = find_similar_pairs(name_counts.drop("ids")).unionByName(exact_matches)
    id_columns = ("user_id", "other_id")
    return (
        _expand_to_id_pairs(materialize(matches), user_names, name_counts)
        .where(F.col("user_id") != F.col("other_id"))
        .groupBy(
            F.least(*id_columns).alias("user_id_a"),
            F.greatest(*id_columns).alias("user_id_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )


def _expand_to_id_pairs(
    matches: DataFrame, user_names: DataFrame, name_counts: DataFrame
) -> DataFrame:
    """Expand each pair of matched names into the corresponding ``user_id`` and ``other_id`` pairs.

    Every such pair of distinct ids belongs in the result. The ids of a frequent name are split into salt buckets
    to spread pair generation across tasks.
    """
    rename_map = {"text": "other_text", "user_id": "other_id"}
    join_keys = ["block", "other_text"]
    salt_counts = materialize(
        name_counts.withColumnsRenamed(rename_map)
        .join(matches, join_keys, "left_semi")
        .select(*join_keys, F.ceil(F.col("ids") / IDS_PER_PORTION).alias("portions"))
    )
    salted_other_ids = lookup_join(
        user_names.withColumnsRenamed(rename_map), salt_counts, join_keys, "inner"
    ).select(
        *join_keys,
        "other_id",
        F.pmod(F.xxhash64("other_id"), "portions").alias("portion")
    )
    return (
        lookup_join(
            user_names, matches.join(salt_counts, join_keys), ["block", "text"], "inner"
        )
        .withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
        # An explicit partition count stops AQE from coalescing small partitions before the join fans out their rows.
        .repartition(shuffle_partitions(matches.sparkSession), *join_keys, "portion")
        .join(salted_other_ids.hint("merge"), [*join_keys, "portion"])
    )
