"""Publication of pseudonymised trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import trips as tr
from fleetlens.plans import stages
from fleetlens.sources import files
from fleetlens.sources.tables import STAGE_FILES


def publish_raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """All inferred trips of every provider, uncleaned, coarse and without identities."""
    return tr.pseudonymize_raw(stages.routed(spark, root), stages.secret(spark))


def publish_clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips without the private provider, coarse, with exact distance, duration and speed."""
    return tr.pseudonymize_clean(stages.clean(spark, root), stages.secret(spark))


def publish_raw_trips_job(spark: SparkSession, root: str, target: str) -> str:
    """Write the raw public trips as CSV, shuffled by pseudonym (not in vehicle order)."""
    files.write_stage_csv(tr.public_order(publish_raw_trips(spark, root)), target)
    return target


def publish_clean_trips_job(spark: SparkSession, root: str, target_dir: str) -> dict[str, str]:
    """Write the routed stage, the clean-trip stage and the public file as CSV.

    Each stage is read back with its declared schema (``STAGE_FILES``) by the next
    one, so segment inference and the route join run a single time.
    """
    out = {stage: f"{target_dir}/{stage}" for stage in STAGE_FILES}
    files.write_stage_csv(stages.routed(spark, root), out["routed"])
    files.write_stage_csv(stages.clean_of(read_stage(spark, target_dir, "routed")), out["clean"])
    public = tr.pseudonymize_clean(read_stage(spark, target_dir, "clean"), stages.secret(spark))
    files.write_stage_csv(tr.public_order(public), out["public"])
    return out


def read_stage(spark: SparkSession, target_dir: str, stage: str) -> DataFrame:
    """A stage file of ``publish_clean_trips_job``: ``routed``, ``clean`` or ``public``."""
    return files.read_stage_csv(spark, f"{target_dir}/{stage}", STAGE_FILES[stage])
