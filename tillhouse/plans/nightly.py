"""The nightly pipeline, which ingests landing files and produces tested gold tables."""

from tillhouse.plans.warehouse import RefreshStrategy, RunResult, Warehouse
from tillhouse.sources.bronze import BronzeStore
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import PartitionGranularity


def run_nightly(
    landing_zone: LandingZone,
    root: str,
    catalog: Catalog | None = None,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> RunResult:
    """Load new files into the bronze tables under ``root``, then refresh and test the downstream models.

    The run name is derived from the bronze revision, so rerunning after a failure resumes the
    same run, and rerunning a completed run with no new files is a no-op.
    """
    bronze = BronzeStore(landing_zone.spark, root).load_all(landing_zone)
    return Warehouse(bronze, root, catalog, period).run(
        f"nightly-{bronze.revision}", RefreshStrategy.LOSSLESS
    )
