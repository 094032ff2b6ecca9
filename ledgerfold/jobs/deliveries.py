"""Batch netting of many independent deliveries with strict (pedantic) validation.

A delivery is one XML file plus the account file it references. Each is validated, paired, netted and
audited independently. The file id is part of every key, so the number of Spark jobs does not grow
with the number of deliveries.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, when

from ledgerfold.functions.labels import first_label
from ledgerfold.operators.audit import DEFAULT_TOLERANCES, Tolerances, audit
from ledgerfold.operators.file_checks import VALID_LEG_FILE, validate_deliveries
from ledgerfold.operators.flows import route_totals
from ledgerfold.operators.netting import net_transfers
from ledgerfold.operators.pairing import paired_flows
from ledgerfold.plans.workspace import materialize, scratch_scope
from ledgerfold.schemas import DEFAULT_DEPTH
from ledgerfold.sources.account_json import map_entries
from ledgerfold.sources.leg_xml import raw_legs
from ledgerfold.sources.store import Table
from ledgerfold.sources.transfer_xml import write_transfers_xml

_BOOK_KEY = ("file_id", "product_id")


def net_deliveries(
    parsed_files: DataFrame,
    parsed_maps: DataFrame,
    output: str,
    *,
    depth: int = DEFAULT_DEPTH,
    tolerances: Tolerances = DEFAULT_TOLERANCES,
    folder_per_delivery: bool = False,
) -> DataFrame:
    """Publish netted transfers for the deliveries that pass validation and audit, and return a report on all of them.

    The report, also stored at ``<output>/report``, gives each file's ``status`` (written,
    audit_failed or invalid_input), its metrics or first fault, and the new ``transfer_id`` that
    identifies its transfers in the XML. Deliveries share output files unless ``folder_per_delivery``
    is set, which produces many small files when deliveries are small.
    """
    spark = parsed_files.sparkSession
    report_table = Table(spark, f"{output}/report")
    with scratch_scope(spark):
        parsed_files, parsed_maps = materialize(
            parsed_files.drop("first_blocker")
        ), materialize(parsed_maps)
        validation_results = materialize(validate_deliveries(parsed_files, parsed_maps))
        transfers = _pair_legs_per_delivery(
            parsed_files, parsed_maps, validation_results.filter("fault IS NULL")
        )
        totals = materialize(route_totals(transfers, _BOOK_KEY))
        netted = materialize(net_transfers(totals, depth, _BOOK_KEY, tolerances.zero))
        with report_table.replacing(
            _build_report(validation_results, totals, netted, tolerances)
        ) as report:
            passed_deliveries = report.filter("status = 'written'").select(
                "file_id", "transfer_id"
            )
            write_transfers_xml(
                netted.join(passed_deliveries, "file_id"),
                output,
                ["file_id"] if folder_per_delivery else [],
            )
    return report_table.read()


def _pair_legs_per_delivery(
    parsed_files: DataFrame, parsed_maps: DataFrame, valid_deliveries: DataFrame
) -> DataFrame:
    legs = raw_legs(
        parsed_files.filter(VALID_LEG_FILE).join(valid_deliveries, "file_id", "semi"),
        "account_file_id",
    )
    return paired_flows(
        legs,
        map_entries(parsed_maps),
        order="leg_index",
        within=["file_id", "account_file_id"],
    )


def _build_report(
    validation_results: DataFrame,
    totals: DataFrame,
    netted: DataFrame,
    tolerances: Tolerances,
) -> DataFrame:
    grouped_by_file = totals.unionByName(netted, allowMissingColumns=True).groupBy(
        "file_id"
    )
    counts = grouped_by_file.agg(
        expr("sum(flows) AS transfers_in"),
        expr("count_if(flows IS NULL) AS transfers_out"),
    )
    metrics = counts.join(audit(totals, netted, ["file_id"], tolerances), "file_id")
    status = first_label(
        {"invalid_input": "fault IS NOT NULL", "written": "verdict = 'passed'"},
        "audit_failed",
    )
    return validation_results.join(metrics, "file_id", "left").select(
        "file_id",
        status.alias("status"),
        "transfers_in",
        "transfers_out",
        "mismatches",
        col("magnitude_after").alias("magnitude"),
        when(col("verdict") == "passed", _uuid_per_file()).alias("transfer_id"),
        "fault",
        "leg_index",
        "field",
    )


def _uuid_per_file() -> Column:
    """Derive a UUID by hashing a per-run salt with the file id, so it is stable across task retries."""
    digest = expr(f"md5(concat('{uuid.uuid4()}', file_id))")
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
