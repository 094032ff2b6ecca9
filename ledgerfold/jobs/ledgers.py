"""Netting job for a Parquet ledger of already paired transfers."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators.audit import DEFAULT_TOLERANCES, Tolerances, audit
from ledgerfold.operators.netting import net_transfers
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import DEFAULT_DEPTH
from ledgerfold.sources.parquet import read_flows

log = logging.getLogger(__name__)


class AuditedNetting(NamedTuple):
    transfers: DataFrame
    verdict: str
    mismatches: int


def net_ledger(
    spark: SparkSession,
    path: str,
    depth: int = DEFAULT_DEPTH,
    tolerances: Tolerances = DEFAULT_TOLERANCES,
) -> AuditedNetting:
    """Net the flows at ``path`` and audit the result against them.

    Mismatches are caused by input that netting has to drop; use ``dropped_routes`` to list it.
    """
    flows = read_flows(spark, path)
    netted = materialize(net_transfers(flows, depth, epsilon=tolerances.zero))
    audit_result = audit(flows, netted, tolerances=tolerances).first()
    log_level = logging.INFO if audit_result.verdict == "passed" else logging.WARNING
    log.log(
        log_level,
        "Audit of the netting of %s: %s, %d mismatches",
        path,
        audit_result.verdict,
        audit_result.mismatches,
    )
    return AuditedNetting(netted, audit_result.verdict, audit_result.mismatches)
