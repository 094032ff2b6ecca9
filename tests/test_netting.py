"""Example-based and invariant tests for the three netting passes and the audit."""

import random

import pytest

from ledgerfold import schemas
from ledgerfold.errors import AuditFailedError, InvalidInputError
from ledgerfold.jobs.ledgers import net_ledger
from ledgerfold.operators.audit import Tolerances, audit, require_balanced
from ledgerfold.operators.flows import orient_net_flows, signed_pairs, stamp_batch_id
from ledgerfold.operators.netting import net_product, net_transfers
from tests import brute_force
from tests.support import assert_same_rows, flows, parse_flows, collect_rows

EXAMPLES = {
    "single": ("A>B 100", "A>B 100"),
    "parallel": ("A>B 50, A>B 75, A>B 25", "A>B 150"),
    "opposite": ("A>B 150, B>A 50", "A>B 100"),
    "reversed": ("A>B 50, B>A 150", "B>A 100"),
    "cancelling": ("A>B 100, B>A 100", ""),
    "cancelling in decimals": ("A>B 0.7, A>B 0.1, B>A 0.8", ""),
    "self transfer": ("A>A 50, A>B 100", "A>B 100"),
    "three accounts": (
        "A>B 100, B>C 80, C>A 60, B>A 40, C>B 30, A>C 20",
        "A>B 20, B>C 10",
    ),
    "triangle": ("A>B 100, B>C 100, C>A 100", ""),
    "chain": ("A>B 5, B>C 5", "A>B 5, B>C 5"),
    "square": ("A>B 5, B>C 5, C>D 5, D>A 5", "A>B 5, B>C 5, C>D 5, D>A 5"),
    "shared edge": ("A>B 10, B>C 10, C>A 10, B>D 4, D>A 4", "B>D 4, D>A 4"),
    "negative route": ("A>B -5, B>A 3", "B>A 3"),
    "correction": ("A>B 5, A>B -2", "A>B 3"),
    "not finite": ("A>B nan, A>B inf, A>B 2, B>C -inf", "A>B 2"),
    "residue": ("A>B 100.000000001, B>A 100", "A>B 1e-9"),
    "large": ("A>B 1e15, B>A 5e14", "A>B 5e14"),
    "enormous": (
        "A>B 3e300, B>C 1e300, C>A 2e300, C>D 0.5",
        "A>B 2e300, C>A 1e300, C>D 0.5",
    ),
    "dust": ("A>B 1e-10, B>A 9e-11", ""),
    "dust that adds up": ("A>B 6e-11, A>B 6e-11", "A>B 1.2e-10"),
    "cents on millions": (
        "A>B 90000000.03, B>C 90000000.01, C>A 90000000.01, B>D 0.02, D>A 0.02",
        "",
    ),
    "star": (
        ", ".join(f"H>S{spoke} 100, S{spoke}>H 30" for spoke in range(20)),
        ", ".join(f"H>S{spoke} 70" for spoke in range(20)),
    ),
    None: ("A>B 5, B>C 5, C>A 6", "C>A 1"),
}
EXAMPLE_LEDGER = [
    flow
    for name, (input_text, _) in EXAMPLES.items()
    for flow in parse_flows(input_text, name)
]


@pytest.fixture(scope="module")
def netted_examples(spark):
    """Net all examples in a single run, each as a separate product over the same accounts."""
    return collect_rows(net_transfers(flows(spark, EXAMPLE_LEDGER)))


@pytest.mark.parametrize("name", EXAMPLES)
def test_example_nets_to_expected_transfers(netted_examples, name):
    assert_same_rows(
        [row for row in netted_examples if row[0] == name],
        parse_flows(EXAMPLES[name][1], name),
    )


def test_example_results_are_unchanged_for_oversized_books(
    spark, group_limit, netted_examples
):
    with group_limit(1):
        assert_same_rows(net_transfers(flows(spark, EXAMPLE_LEDGER)), netted_examples)


@pytest.mark.parametrize("product", ["shared edge", None, "unknown"])
def test_net_product_matches_full_ledger_netting(spark, netted_examples, product):
    expected = [row for row in netted_examples if row[0] == product]
    assert_same_rows(net_product(flows(spark, EXAMPLE_LEDGER), product), expected)


def test_empty_result_preserves_schema(spark):
    netted_df = net_transfers(flows(spark, ""))
    assert netted_df.dtypes == list(schemas.FLOWS_SCHEMA.items())
    assert netted_df.isEmpty()


@pytest.mark.parametrize("decimals", [0, 2, 15])
def test_netting_random_ledgers_preserves_balances_and_removes_triangles(
    spark, decimals
):
    ledger = brute_force.random_flows(
        decimals, books=60, accounts=7, rows=40, decimals=decimals, largest=1000
    )
    netted = collect_rows(net_transfers(flows(spark, ledger)))
    assert_same_rows(netted, brute_force.net(ledger))
    assert brute_force.mismatches(ledger, netted) == 0
    assert not brute_force.cycles({row[:3] for row in netted}, 3)
    assert set(collect_rows(net_transfers(flows(spark, netted)))) == set(netted)


def test_netting_is_deterministic_across_row_order_and_partitioning(spark):
    ledger = brute_force.random_flows(
        1, books=2, accounts=5, rows=3000, decimals=15, largest=10**6
    )
    shuffled = random.Random(2).sample(ledger, len(ledger))
    coalesced_df = flows(spark, ledger).coalesce(1)
    shuffled_df = flows(spark, shuffled).repartition(7)
    assert set(collect_rows(net_transfers(coalesced_df))) == set(
        collect_rows(net_transfers(shuffled_df))
    )


def test_audit_passes_for_large_sums_of_fractional_quantities(spark):
    ledger_df = flows(
        spark,
        brute_force.random_flows(3, books=2, accounts=5, rows=5000, largest=10**7),
    )
    require_balanced(ledger_df, net_transfers(ledger_df))


def test_audit_accepts_split_and_rerouted_transfers(spark):
    require_balanced(
        flows(spark, "A>B 150, B>A 50, C>C 9"), flows(spark, "A>H 100, H>B 60, H>B 40")
    )


def test_audit_error_reports_mismatched_account_count(spark):
    with pytest.raises(AuditFailedError, match="2 accounts") as exc_info:
        require_balanced(flows(spark, "A>B 100"), flows(spark, "A>B 150"))
    assert exc_info.value.mismatches == 2


def test_audit_magnitude_check_detects_accumulated_drift(spark):
    before_df = flows(spark, ", ".join(f"A{n}>B{n} 1" for n in range(100)))
    after_df = flows(spark, ", ".join(f"A{n}>B{n} 1.000000009" for n in range(100)))
    with pytest.raises(AuditFailedError, match="Absolute balances"):
        require_balanced(before_df, after_df)
    assert (
        audit(before_df, after_df, tolerances=Tolerances(magnitude=1e-5))
        .first()
        .verdict
        == "passed"
    )


def test_net_ledger_reports_balances_changed_by_netting(spark, tmp_path):
    flows(
        spark, [("P", "A", "B", -5.0), ("P", "B", "A", 3.0), ("P", "C", None, 1.0)]
    ).write.parquet(f"{tmp_path}/in")
    result = net_ledger(spark, f"{tmp_path}/in")
    assert collect_rows(result.transfers) == parse_flows("B>A 3")
    assert (result.verdict, result.mismatches) == ("balances_differ", 3)


def test_net_ledger_rejects_input_missing_required_column(spark, tmp_path):
    flows(spark, "A>B 1").drop("acc_to").write.parquet(f"{tmp_path}/in")
    with pytest.raises(InvalidInputError, match="acc_to"):
        net_ledger(spark, f"{tmp_path}/in")


def test_orient_net_flows_inverts_signed_pairs(spark):
    routes = "AC10>AC2 1, AC2>AC10 2"
    signed_df = signed_pairs(flows(spark, routes))
    assert_same_rows(signed_df, parse_flows("AC10>AC2 1, AC10>AC2 -2"))
    assert_same_rows(orient_net_flows(signed_df), parse_flows(routes))


def test_batch_id_is_shared_by_all_rows_and_unique_per_batch(spark):
    ledger_df = flows(spark, "A>B 1, B>C 2, C>D 3").repartition(3)
    first_ids, second_ids = (
        {row[4] for row in collect_rows(stamp_batch_id(ledger_df))} for _ in range(2)
    )
    assert len(first_ids) == len(second_ids) == 1
    assert first_ids != second_ids
