"""Customer ids that belong to one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.components import connected
from cartwright.operators.quality import EMAIL_PATTERN
from cartwright.sources.workspace import Workspace


def contacts(customers: DataFrame) -> DataFrame:
    """The contacts by which customers can be told to be the same: id, value.

    Emails that are addresses and phones of ten digits. A customer without any has one row, with a NULL value.
    """
    email = F.when(F.col("email").rlike(EMAIL_PATTERN), F.concat(F.lit("email "), F.col("email")))
    phone = F.when(F.col("phone").rlike(r"^[0-9]{10}\z"), F.concat(F.lit("phone "), F.col("phone")))
    known = customers.where("customer_id IS NOT NULL").select(F.col("customer_id").alias("id"), F.array_compact(F.array(email, phone)).alias("values"))
    return known.select("id", F.explode_outer("values").alias("value")).distinct()


def customer_identities(members: DataFrame, ws: Workspace) -> DataFrame:
    """The identity of each customer id: customer_id, identity_id (its smallest customer id), members.

    ``members`` are rows of :func:`contacts`. Ids that share a contact are one identity, also through other ids.
    """
    groups = connected(members, ws)
    sizes = groups.groupBy("group").agg(F.count("*").alias("members"))
    return groups.join(sizes, "group").select(F.col("id").alias("customer_id"), F.col("group").alias("identity_id"), "members")
