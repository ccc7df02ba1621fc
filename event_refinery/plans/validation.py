"""Row-level validation results for Bronze and the normalised values they are based on."""

from pyspark.sql import DataFrame, SparkSession

from event_refinery.operators import strict_validation as strict
from event_refinery.operators.basic_validation import validate_leniently
from event_refinery.operators.normalization import normalize_instants, normalize_uuids
from event_refinery.schemas import POSITION_COLUMNS
from event_refinery.sources.dataset import Dataset


def basic_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Bronze row with its leniently parsed envelope and first error from ten basic checks."""
    return validate_leniently(Dataset(spark, folder).bronze_to_parse())


def strict_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Bronze row with its typed event columns, or the first of the 46 rules it violates."""
    return strict.validate_strictly(Dataset(spark, folder).bronze_to_parse())


def envelope_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Bronze row's first envelope error: malformed, missing, wrong type or unsupported."""
    return strict.check_envelopes(Dataset(spark, folder).bronze_to_parse())


def key_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each record's key matches the resource id in its message."""
    return strict.check_keys(Dataset(spark, folder).bronze_to_parse())


def future_event_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each event time is ahead of broker time, and flag excessive clock skew."""
    return strict.check_clocks(Dataset(spark, folder).bronze_to_parse())


def payload_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six typed payload columns or first payload error for each row with a valid envelope."""
    return strict.check_payloads(Dataset(spark, folder).bronze_to_parse())


def uuid_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Bronze row's key and ids in the canonical form used for joins and deduplication."""
    return normalize_uuids(Dataset(spark, folder).bronze_to_parse())


def instant_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each instant in Bronze into a timestamp, truncated nanoseconds and canonical text, or an error."""
    return normalize_instants(Dataset(spark, folder).bronze_to_parse())


def canonical_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid publication's canonical JSON, used to distinguish duplicates from conflicts."""
    valid_df = strict.valid_publications(Dataset(spark, folder).bronze_to_parse())
    return valid_df.select(*POSITION_COLUMNS, "eventId", "canonical_json")
