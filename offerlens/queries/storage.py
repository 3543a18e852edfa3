"""Queries that load, export, audit and vacuum the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import audits, findings
from offerlens.plans import collector, export, loading, models, upkeep
from offerlens.sources.folder import TableFolder, read_tables
from offerlens.sources.schemas import CORE_TABLES, PRICE_HISTORY, SAVED_MODELS
from offerlens.sources.warehouse import create_scratch_warehouse


def create_price_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three core tables with constraints enforced; count loaded and rejected rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder)
    loading.create_tables(folder, warehouse)
    return loading.load_report(warehouse.snapshot())


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export price history joined to products as sorted files per category, and read it back."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder)
    export.export_history(folder, warehouse)
    return export.read_export(warehouse)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned, invalid and duplicate rows."""
    return audits.audit_integrity(*read_tables(spark, data_dir, *CORE_TABLES))


def stored_stats_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product crawls whose stored market statistics are inconsistent with their offers."""
    return audits.audit_stored_stats(*read_tables(spark, data_dir, PRICE_HISTORY))


def storage_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, collect, train and refresh the anomalies, then reclaim storage from replaced rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder)
    loading.create_tables(folder, warehouse)
    with warehouse.change() as txn:
        txn.replace(SAVED_MODELS, folder.read(SAVED_MODELS))
    collector.collect(folder, warehouse)
    models.run_models(warehouse)
    with warehouse.change() as txn:
        models.replace_anomalies(
            txn, findings.cheap_offers(txn.base.read(PRICE_HISTORY))
        )
    return upkeep.reclaim_report(warehouse, (*CORE_TABLES, SAVED_MODELS))
