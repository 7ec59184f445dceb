"""Account linking and entity resolution using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.identifiers import normalize_email
from tillstar.operators.components import group_by_shared_tokens
from tillstar.operators.joins import lookup_join
from tillstar.plans.star import StarSource, open_star
from tillstar.sources.storage import materialize


def accounts_linked_by_cards(spark: SparkSession, source: StarSource) -> DataFrame:
    """Group accounts linked by shared payment cards, directly or transitively.

    Returns one row per known user who paid with a known card. ``group_id`` is the minimum
    ``user_uuid`` in the group.
    """
    star = open_star(spark, source)
    user_cards = star.orders.select("user_uuid", "card_number").distinct()
    edges = materialize(star.with_card(star.with_user(user_cards)))
    grouped = _with_component_id(edges, edges, "card_number", "group_id")
    group_sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("user_uuid").alias("group_users"),
        F.count_distinct("card_number").alias("group_cards"),
    )
    return lookup_join(
        grouped.select("user_uuid", "group_id").distinct(), group_sizes, "group_id"
    )


def resolve_duplicate_users(spark: SparkSession, source: StarSource) -> DataFrame:
    """Group duplicate accounts linked by a shared phone number or email address.

    Returns one row per user. ``person_id`` is the minimum ``user_uuid`` in the group.
    """
    # Phone numbers are all digits and email addresses contain an @, so the two never collide.
    contacts = F.array("phone_number", normalize_email(F.col("email_address"))).alias(
        "contacts"
    )
    users = materialize(open_star(spark, source).users.select("user_uuid", contacts))
    edges = users.select("user_uuid", F.explode("contacts").alias("contact")).dropna()
    resolved_users = _with_component_id(
        users.select("user_uuid"), edges, "contact", "person_id"
    )
    account_counts = resolved_users.groupBy("person_id").agg(
        F.count("*").alias("accounts")
    )
    return lookup_join(resolved_users, account_counts, "person_id")


def _with_component_id(
    df: DataFrame, edges: DataFrame, token_col: str, id_col: str
) -> DataFrame:
    components = group_by_shared_tokens(edges, "user_uuid", token_col, id_col)
    labelled = lookup_join(df, components, "user_uuid", "left")
    return labelled.withColumn(id_col, F.coalesce(id_col, "user_uuid"))
