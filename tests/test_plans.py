"""Tests for the distributed execution utilities and the physical plans that rely on them."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerfold.operators.accounts import get_current_accounts, resolve_accounts
from ledgerfold.operators.flows import net_bilateral
from ledgerfold.operators.netting import top_exposures
from ledgerfold.operators.pairing import pair_legs, paired_flows
from ledgerfold.plans.groups import map_groups, split_by_group_size
from ledgerfold.plans.ordering import number_rows, running_sums
from ledgerfold.plans.workspace import (
    materialize_and_clean_up,
    iterate_until_converged,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from ledgerfold.sources.parquet import LedgerFolder
from tests.support import assert_same_rows, collect_rows, create_df


def get_final_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_running_sums_accumulate_across_partitions(spark, group_limit):
    rng = random.Random(4)
    groups = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in [(None, 900), ("a", 1), ("hot", 1500)]
    }
    rows = [
        (key, position, amount)
        for key, amounts in groups.items()
        for position, amount in enumerate(amounts)
    ]
    totals = [total for amounts in groups.values() for total in accumulate(amounts)]
    shuffled_df = create_df(
        spark, "key string, place int, amount bigint", rng.sample(rows, len(rows))
    )
    with group_limit(1):
        totals_df = running_sums(shuffled_df, ["key"], ["place"], {"total": "amount"})
        assert_same_rows(totals_df, [(*row, total) for row, total in zip(rows, totals)])
        numbered_df = number_rows(shuffled_df, [], ["key", "place"], "line")
        assert_same_rows(
            numbered_df, [(*row, row_number) for row_number, row in enumerate(rows, 1)]
        )


def test_split_by_group_size_separates_oversized_groups(spark, group_limit):
    sizes = {None: 4, "a": 3, "b": 1}
    df = create_df(
        spark,
        "key string, n int",
        [(key, n) for key, size in sizes.items() for n in range(size)],
    )
    with group_limit(3):
        within_limit_df, oversized_df = split_by_group_size(df, ["key"])
        assert_same_rows(
            map_groups(
                within_limit_df, ["key"], lambda group: [(len(group),)], "size int"
            ),
            [("a", 3), ("b", 1)],
        )
        assert_same_rows(oversized_df, [(None, n) for n in range(4)])
    with group_limit(4):
        assert split_by_group_size(df, ["key"])[1] is None


def test_checkpoint_dir_is_required_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert get_checkpoint_folder(make_fake_session("local[2]", {})).startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session("yarn", {}))


def test_unused_scratch_tables_are_cleaned_up(spark):
    def list_scratch_tables() -> set[Path]:
        return set(Path(get_checkpoint_folder(spark)).glob("scratch-*"))

    input_df = materialize(spark.range(1))
    initial_tables = list_scratch_tables()
    with scratch_scope(spark):
        result_df = iterate_until_converged(
            input_df, lambda df: materialize(df).selectExpr("id + 1 AS id"), "id < 4"
        )
        assert collect_rows(result_df) == [(4,)]
        assert len(list_scratch_tables() - initial_tables) == 2
    assert list_scratch_tables() == initial_tables

    with scratch_scope(spark):
        assert collect_rows(
            materialize_and_clean_up(
                spark, lambda: materialize(materialize(input_df)).distinct()
            )
        ) == [(0,)]
        assert len(list_scratch_tables() - initial_tables) == 1
    assert list_scratch_tables() == initial_tables


def test_hot_portfolio_uses_skew_join_when_mapping_is_not_broadcast(
    spark, configured, capsys
):
    legs_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS portfolio_number"
    )
    mapping_df = spark.range(90_000).selectExpr(
        "id AS entry_no", "string(id) AS portfolio_number", "'A' AS account"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with configured(skew_join_conf):
        resolved_df = resolve_accounts(legs_df, get_current_accounts(mapping_df))
        assert len(collect_rows(resolved_df)) == 90_000
        assert "skew=true" in get_final_plan(resolved_df, capsys)


def test_net_bilateral_uses_one_shuffle_with_pushdown_and_column_pruning(
    spark, configured, sample_ledger, capsys
):
    with configured({"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(
            net_bilateral(LedgerFolder(spark, sample_ledger).flows()).filter(
                "product_id <=> 'P'"
            ),
            capsys,
        )
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "EqualNullSafe(product_id,P)" in plan
    assert "booked_at" not in plan


def test_paired_flows_uses_one_shuffle(spark, sample_ledger, capsys):
    accounts_df = create_df(
        spark, "portfolio_number string, account string", [("F1", "A")]
    )
    plan = get_final_plan(
        paired_flows(LedgerFolder(spark, sample_ledger).legs(), accounts_df), capsys
    )
    assert plan.count(" Exchange ") == 1
    assert "partial_min_by" in plan


def test_pair_legs_reshuffles_only_unexpected_sides(spark, sample_ledger, capsys):
    accounts_df = create_df(
        spark, "portfolio_number string, account string", [("F1", "A")]
    )
    plan = get_final_plan(
        pair_legs(LedgerFolder(spark, sample_ledger).legs(), accounts_df), capsys
    )
    _, all_legs_plan, unexpected_sides_plan = plan.split(" Exchange ")
    assert "partial_min_by" in all_legs_plan and all_legs_plan.count("FileScan") == 1
    assert (
        "IN (SELL,BUY)" in unexpected_sides_plan
        and unexpected_sides_plan.count("FileScan") == 1
    )


def test_top_exposures_applies_partial_limit_before_shuffle(
    spark, sample_ledger, capsys
):
    plan = get_final_plan(
        top_exposures(LedgerFolder(spark, sample_ledger).flows()), capsys
    )
    assert "row_number(), 3, Partial" in plan
