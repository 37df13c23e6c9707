"""The four source systems for provider data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.sources.extracts import read_extract

# Maps each system's short name, as used in reports, to its extract name.
PROVIDER_SYSTEMS = {
    "eligibility": "eligibility_npis",
    "reference": "reference_providers",
    "crm": "crm_providers",
    "claims": "claims_providers",
}


def read_systems(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    """Read the extracts for the named systems, defaulting to all four."""
    return {
        name: read_extract(spark, source, PROVIDER_SYSTEMS[name])
        for name in names or PROVIDER_SYSTEMS
    }


def is_active() -> Column:
    """Return a predicate matching reference rows with ACTIVE (in-network) status."""
    return F.col("status") == "ACTIVE"
