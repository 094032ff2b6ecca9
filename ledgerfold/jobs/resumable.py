"""Run netting on the leg feed in checkpointed stages that can resume after an application restart."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.graph.drain import drain_cycles
from ledgerfold.operators.accounts import get_current_accounts
from ledgerfold.operators.flows import net_bilateral, stamp_batch_id
from ledgerfold.operators.pairing import paired_flows
from ledgerfold.plans.workspace import scratch_scope
from ledgerfold.schemas import DEFAULT_DEPTH
from ledgerfold.sources.filesystem import Location
from ledgerfold.sources.store import Table

STAGES = ("pair", "offset", "drain")


class ResumableNetting:
    """A netting run identified by its work folder. To resume it, create an instance with the same folder.

    Each stage commits a table under the run's UUID, and stages that have already committed are skipped.
    The last stage writes the output table, so the run's results become visible atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_folder: str,
        output: str,
        depth: int = DEFAULT_DEPTH,
    ):
        self.spark = spark
        self.depth = depth
        self.run_id = _get_or_create_run_id(spark, f"{work_folder}/run_id")
        self.transfers = Table(spark, f"{work_folder}/transfers")
        self.edges = Table(spark, f"{work_folder}/edges")
        self.output = Table(spark, output)

    def run(
        self, legs: DataFrame, entries: DataFrame, stop_after: str = STAGES[-1]
    ) -> list[str]:
        """Run the pending stages up to and including ``stop_after`` and return their names."""
        stages: dict[str, tuple[Table, Callable[[], DataFrame]]] = {
            "pair": (
                self.transfers,
                lambda: paired_flows(legs, get_current_accounts(entries)),
            ),
            "offset": (self.edges, lambda: net_bilateral(self.transfers.read())),
            "drain": (
                self.output,
                lambda: stamp_batch_id(
                    drain_cycles(self.edges.read(), self.depth), self.run_id
                ),
            ),
        }
        executed_stages = []
        for name in STAGES[: STAGES.index(stop_after) + 1]:
            table, compute = stages[name]
            if not table.commits.has(self.run_id):
                with scratch_scope(self.spark):
                    table.overwrite(compute(), self.run_id)
                executed_stages.append(name)
        return executed_stages


def _get_or_create_run_id(spark: SparkSession, folder: str) -> str:
    """Return the run id, creating it if needed. It is stored as an empty file's name to avoid partial writes."""
    if not Location(spark, folder).names():
        Location(spark, f"{folder}/{uuid.uuid4()}").write()
    return Location(spark, folder).names()[0]
