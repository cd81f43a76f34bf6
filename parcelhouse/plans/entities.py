"""Customer entity resolution: ids linked by a shared email or phone, followed transitively.

Connected components are found by label propagation on the bipartite graph of
customer ids and contact values. Each round, every contact takes the smallest label
of its ids, then every id takes the smallest label of its contacts; both steps are
``groupBy(...).min`` aggregations, so a contact shared by a huge number of ids is
combined map-side. Rounds repeat until no label changes (no round cap), and every
round is checkpointed to the shared folder to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse import rules
from parcelhouse.session import ensure_checkpoint_dir


def contact_links(clean_customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, contact) pairs; 'Unknown' contacts link nothing."""
    email = clean_customers.select("customer_id", F.concat(F.lit("e:"), F.col("email")).alias("contact")).where(
        F.col("email").isNotNull() & (F.col("email") != rules.UNKNOWN_LABEL)
    )
    phone = clean_customers.select("customer_id", F.concat(F.lit("p:"), F.col("phone")).alias("contact")).where(
        F.col("phone").isNotNull() & (F.col("phone") != rules.UNKNOWN_LABEL)
    )
    return email.unionByName(phone).distinct()


def connected_components(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(customer_id, cluster_id) with cluster_id the smallest id of the component."""
    spark = ids.sparkSession
    ensure_checkpoint_dir(spark)
    labels = ids.select("customer_id", F.col("customer_id").alias("label")).checkpoint()
    links = links.checkpoint()
    while True:
        contact_label = links.join(labels, "customer_id").groupBy("contact").agg(F.min("label").alias("label"))
        proposed = links.join(contact_label, "contact").groupBy("customer_id").agg(F.min("label").alias("candidate"))
        updated = (
            labels.join(proposed, "customer_id", "left")
            .select(
                "customer_id",
                F.least(F.col("label"), F.coalesce(F.col("candidate"), F.col("label"))).alias("label"),
                (F.col("candidate") < F.col("label")).alias("changed"),
            )
            .checkpoint()
        )
        if updated.where(F.col("changed")).isEmpty():
            return updated.select("customer_id", F.col("label").alias("cluster_id"))
        labels = updated.select("customer_id", "label")


def customer_entity_resolution(clean_customers: DataFrame) -> DataFrame:
    """One row per customer id with its entity's smallest id and the entity's size."""
    ids = clean_customers.select("customer_id").distinct()
    clusters = connected_components(ids, contact_links(clean_customers))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
