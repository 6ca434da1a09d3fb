"""Entity resolution for holders split into several clients by exact matching on name and tax id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.text import fold_name
from tallyweave.operators.components import connected_components
from tallyweave.operators.joins import hot_keys_by_count, salted_join
from tallyweave.plans.bank.lines import CLIENT_KEY
from tallyweave.scratch import materialize


def find_name_conflicts(lines: DataFrame) -> DataFrame:
    """Find tax ids with multiple names, flagged ``cosmetic`` if only case and spacing differ."""
    name_counts = (
        lines.dropna(subset=CLIENT_KEY)
        .groupBy(*CLIENT_KEY)
        .agg(F.count("*").alias("n"))
    )
    return (
        name_counts.withColumn("folded", fold_name("nome"))
        .groupBy("cpf")
        .agg(
            F.count("*").alias("n_names"),
            F.sum("n").alias("n_lines"),
            F.expr("min(struct(-n, nome)).nome AS main_name"),
            F.expr("sum(n) - max(n) AS other_lines"),
            F.expr("min(folded) = max(folded) AS cosmetic"),
        )
        .filter("n_names > 1")
    )


def build_identity_groups(lines: DataFrame) -> DataFrame:
    """Group clients that are transitively linked by a shared tax id or normalized name.

    The graph's nodes are tax ids. Each is linked only to the minimum id for each of its names, so
    a name shared by n clients produces n edges instead of one per pair.
    """
    clients = lines.filter("cpf IS NOT NULL").select(*CLIENT_KEY).distinct()
    clients = materialize(clients.withColumn("folded", fold_name("nome")))
    named_clients = clients.filter("folded <> ''").select("folded", "cpf")
    id_ranges = named_clients.groupBy("folded").agg(
        F.min("cpf").alias("least"), F.max("cpf").alias("greatest")
    )
    edges = salted_join(
        named_clients, id_ranges.filter("least < greatest"), ["folded"]
    ).select("cpf", "least")
    components = connected_components(edges).toDF("cpf", "component")

    tax_ids = clients.groupBy("cpf").count().join(components, "cpf", "left")
    tax_ids = materialize(
        tax_ids.withColumn("component", F.coalesce("component", "cpf"))
    )
    groups = tax_ids.groupBy("component").agg(
        F.min("cpf").alias("group_cpf"),
        F.sum("count").alias("n_clients"),
        F.count("*").alias("n_cpfs"),
    )
    grouped_ids = salted_join(tax_ids.drop("count"), groups, ["component"]).drop(
        "component"
    )
    hot_keys = hot_keys_by_count(tax_ids, ["cpf"], "count")
    return salted_join(clients.drop("folded"), grouped_ids, ["cpf"], hot=hot_keys)
