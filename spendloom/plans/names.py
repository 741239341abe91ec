"""Entity resolution for product name variants, manufacturer names and drug families."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.text import fold, is_non_empty
from spendloom.operators.components import connected_components
from spendloom.operators.groups import with_group_aggregates
from spendloom.operators.joins import lookup
from spendloom.operators.similarity import one_edit_links, token
from spendloom.schema import DRUG, OVERALL, PRODUCT
from spendloom.sources.tables import read_table
from spendloom.workspace import checkpoint

# Shorter names are too often within one edit of a different company's name.
MIN_FUZZY_NAME_LENGTH = 8


def _most_frequent(*columns: str) -> Column:
    """Aggregate to the struct of ``columns`` with the highest ``row_count``, breaking ties by the lowest values."""
    return F.min(F.struct(-F.col("row_count"), *columns))


def find_product_name_variants(published: DataFrame) -> DataFrame:
    """Find products with matching normalized names and map each to its group's most frequent spelling."""
    products = published.groupBy(*PRODUCT).agg(F.count("*").alias("row_count"))
    match_keys = {
        f"folded_{name}": F.nullif(fold(F.col(name)), F.lit("")) for name in PRODUCT
    }
    normalized = checkpoint(products.withColumns(match_keys)).dropna()
    grouped = with_group_aggregates(
        normalized,
        list(match_keys),
        variant_count=F.count("*"),
        canonical=_most_frequent(*PRODUCT),
    )
    return grouped.filter("variant_count > 1").selectExpr(
        *PRODUCT,
        "row_count",
        "variant_count",
        "canonical.brand_name AS canonical_brand",
        "canonical.generic_name AS canonical_generic",
        "canonical.manufacturer_name AS canonical_manufacturer",
    )


def cluster_manufacturer_names(published: DataFrame) -> DataFrame:
    """Map each manufacturer name to the most frequent one linked to it by normalization or a chain of single edits."""
    name = F.col("manufacturer_name")
    name_counts = (
        published.filter(name != OVERALL)
        .groupBy(name)
        .agg(F.count("*").alias("row_count"))
    )
    normalized = checkpoint(name_counts.withColumn("fold", fold(name))).filter(
        "fold != ''"
    )

    fuzzy_candidates = (
        normalized.select("fold")
        .filter(F.length("fold") >= MIN_FUZZY_NAME_LENGTH)
        .distinct()
    )
    components = connected_components(one_edit_links(fuzzy_candidates))
    with_roots = lookup(
        normalized.withColumn("node", token(F.col("fold"))), components, ["node"]
    )
    clustered = checkpoint(
        with_roots.select(
            name, "row_count", F.coalesce("root", "node").alias("cluster")
        )
    )

    resolved = with_group_aggregates(
        clustered,
        ["cluster"],
        cluster_size=F.count("*"),
        canonical=_most_frequent("manufacturer_name"),
    )
    canonical_name = F.col("canonical.manufacturer_name").alias("canonical_name")
    return resolved.select(name, "row_count", canonical_name, "cluster_size")


def cluster_drug_families(drugs: DataFrame) -> DataFrame:
    """Cluster fully named drugs by shared brand or generic name, adding each family's lowest generic name and size.

    Graph nodes are generics. A brand with several generics adds an edge from each of them to the lowest one.
    """
    valid_drugs = drugs.filter(
        is_non_empty(F.col("brand_name")) & is_non_empty(F.col("generic_name"))
    )
    drugs = checkpoint(valid_drugs.select(*DRUG).distinct())
    edges = with_group_aggregates(
        drugs, ["brand_name"], lowest=F.min("generic_name")
    ).select("generic_name", "lowest")
    with_roots = lookup(
        drugs,
        connected_components(edges).withColumnRenamed("node", "generic_name"),
        ["generic_name"],
    )
    members = checkpoint(
        with_roots.select(
            *DRUG, F.coalesce("root", "generic_name").alias("family_name")
        )
    )
    return with_group_aggregates(members, ["family_name"], family_size=F.count("*"))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate products that differ only in case, spacing or punctuation, and pick a canonical spelling."""
    return find_product_name_variants(
        read_table(spark, tables_dir, "published_spending")
    )


def manufacturer_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve variant and misspelled manufacturer names to one canonical name each."""
    return cluster_manufacturer_names(
        read_table(spark, tables_dir, "published_spending")
    )


def drug_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group drugs linked by shared brand or generic names, so that reformulations can be reported together."""
    published = read_table(spark, tables_dir, "published_spending").select(*DRUG)
    return cluster_drug_families(
        published.union(
            read_table(spark, tables_dir, "source_records").select(
                "brnd_name", "gnrc_name"
            )
        )
    )
