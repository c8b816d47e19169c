"""Data quality audits for the topic and the archive."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import audits
from footfall.sources.tables import event_messages, raw_events


def schema_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quoted timestamps and float or long transaction IDs that a consumer with integer fields would lose."""
    return audits.narrow_schema_losses(event_messages(spark, data_dir))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per hour that would be dropped at lateness thresholds from ten seconds to ten minutes."""
    return audits.lateness(event_messages(spark, data_dir))


def dedup_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rows dropped by deduplication as true duplicates or distinct events in the same millisecond."""
    return audits.dedup_losses(event_messages(spark, data_dir))


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate archive rows per day, to show when a tracker fault occurred."""
    return audits.quality_by_day(raw_events(spark, data_dir))


def archive_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the archive, counting unmatched events on each side per hour."""
    return audits.reconcile_events(
        raw_events(spark, data_dir), event_messages(spark, data_dir)
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payload field and JSON type, with its first and last occurrence, to detect schema drift."""
    return audits.field_census(event_messages(spark, data_dir))
