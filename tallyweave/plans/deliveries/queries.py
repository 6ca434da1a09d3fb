"""Entry points that run the delivery jobs and reports on a directory of input tables.

These wrappers write to a scratch folder; call the underlying jobs directly to persist the output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.plans.deliveries import files, landing, reconcile, scan, schema_check
from tallyweave.scratch import create_scratch_folder
from tallyweave.sources.inputs import load


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger of every delivery that is eligible for reconciliation."""
    return reconcile.reconcile_all(
        _files(spark, data_dir), create_scratch_folder(spark, "deliveries")
    )


def extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid extract lines into a typed table, quarantine the rest, and return both."""
    return scan.load_lines(
        _files(spark, data_dir), create_scratch_folder(spark, "deliveries")
    )


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all delivered files in a raw zone and return its manifest."""
    raw_zone = landing.RawZone(spark, create_scratch_folder(spark, "raw-zone"))
    return raw_zone.land(_files(spark, data_dir)).manifest()


def restore_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all delivered files, restore them to the filesystem, and return the restore report."""
    output_dir = create_scratch_folder(spark, "raw-zone")
    raw_zone = landing.RawZone(spark, f"{output_dir}/zone").land(
        _files(spark, data_dir)
    )
    return raw_zone.restore(f"{output_dir}/files")


def extract_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's kind, date and position in its delivery's merge order."""
    return files.manifest(_files(spark, data_dir))


def schema_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each extract's inferred schema with the declared schema."""
    return schema_check.build_schema_report(_files(spark, data_dir))


def delivery_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery would pass strict validation, with the reason for any failure."""
    return files.validate_deliveries(_files(spark, data_dir))


def latest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified file in each folder."""
    return files.get_latest_file_per_folder(_files(spark, data_dir))


def missing_extract_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days for which a branch sent no movement file."""
    return files.missing_days(_files(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "extract_files")
