"""Queries that build, apply, update and audit the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.names import normalize_name
from ebbline.operators import mapping
from ebbline.operators.mapping import NAME, TARGET
from ebbline.operators.master import Merge, build_merged_mapping
from ebbline.operators.spellings import aggregate_customer_names
from ebbline.plans import customers
from ebbline.plans.loading import load_sheets
from ebbline.queries.common import create_scratch_outputs, cast_decimals_to_double
from ebbline.schemas import CUSTOMER_MASTER, PRIOR_MASTER, REVENUE_DETAIL
from ebbline.sources.masters import MASTER_TABLE
from ebbline.sources.tables import read_table


def _read_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_customer_names(read_table(spark, data_dir, "revenue_long"))


def _publish_and_read_master(
    spark: SparkSession,
    data_dir: str,
    prior_mapping: DataFrame | None,
    merge_mode: Merge,
) -> DataFrame:
    loaded = load_sheets(read_table(spark, data_dir, "sheet_rows"))
    version = customers.publish_master(
        loaded, create_scratch_outputs(spark), prior_mapping, merge_mode
    )
    return version.read(MASTER_TABLE, CUSTOMER_MASTER)


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial master from raw sheets, with likely duplicates and suggestions in review order."""
    return _publish_and_read_master(spark, data_dir, None, Merge.NOTHING)


def prepare_customers_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master for a new period, keeping prior mappings and listing new names first."""
    return _publish_and_read_master(
        spark, data_dir, master_mapping(spark, data_dir), Merge.NOTHING
    )


def prepare_customers_auto_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master for a new period with all suggested consolidations applied."""
    return _publish_and_read_master(
        spark, data_dir, master_mapping(spark, data_dir), Merge.WHOLE_NAMES
    )


def auto_merge_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `prepare_customers_auto_merge` mapping without searching for weak matches."""
    loaded = load_sheets(read_table(spark, data_dir, "sheet_rows"))
    return build_merged_mapping(loaded.revenue, master_mapping(spark, data_dir))


def master_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manually edited master to one effective target per name."""
    return mapping.effective_mapping(read_table(spark, data_dir, "prior_master"))


def master_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join this period's names to their prior targets, flagging unmatched names as new."""
    mapped_names = mapping.carry_forward_targets(
        _read_customer_names(spark, data_dir), master_mapping(spark, data_dir)
    )
    return mapped_names.withColumnRenamed("customer", NAME).select(
        NAME, TARGET, "is_new"
    )


def apply_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each flattened revenue row to its reporting name, without aggregating."""
    revenue = read_table(spark, data_dir, "revenue_long")
    normalized = revenue.withColumn("customer", normalize_name("customer_raw"))
    detail = normalized.select(*REVENUE_DETAIL.names)
    return cast_decimals_to_double(
        mapping.apply_mapping(detail, master_mapping(spark, data_dir))
    )


def consolidation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts before and after mapping, the new name count and remapped revenue."""
    impact = mapping.summarize_mapping_impact(
        _read_customer_names(spark, data_dir), master_mapping(spark, data_dir)
    )
    return cast_decimals_to_double(impact)


def master_review_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master as editable CSV and reimport it as a new version, without data loss."""
    outputs = create_scratch_outputs(spark)
    customers.import_master(read_table(spark, data_dir, "prior_master"), outputs)
    return customers.publish_reviewed_master(outputs).read(MASTER_TABLE, PRIOR_MASTER)


def master_edits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the edit log into the stored mapping, applying the latest edit for each name."""
    outputs = create_scratch_outputs(spark)
    customers.store_mapping(master_mapping(spark, data_dir), outputs)
    version = customers.merge_mapping_edits(
        read_table(spark, data_dir, "master_edits"), outputs
    )
    return version.read(customers.MAPPING_TABLE)


def master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editing mistakes in the master that silently split or misattribute revenue."""
    master = read_table(spark, data_dir, "prior_master")
    return mapping.audit_master(master, _read_customer_names(spark, data_dir))


def master_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name transitively to its final target, e.g. after successive acquisitions."""
    return mapping.resolve_chains(master_mapping(spark, data_dir))
