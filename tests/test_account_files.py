"""Tests for reading account map files in parallel splits. The malformed documents are synthetic."""

import json
import random
from pathlib import Path

import pytest

from ledgerfold.operators.file_checks import (
    account_file_faults,
    check_account_files,
    unloadable_account_files,
)
from ledgerfold.sources.account_files import read_account_files
from ledgerfold.sources.account_json import map_entries
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_JSON = rb'{"a,b": "x\\", "q\",{": "]\",", "n": {"i": "1", "j": [2, {"k": ","}]}, "": "", "a,b": "y", "z": "\ud800"}'

DOCUMENTS = [
    EDGE_CASE_JSON,
    ' \n{"é": "字,字",\r\n "b": null , "b": "mended"} '.encode(),
    *(
        b"",
        b"{}",
        b"[]",
        b"null",
        b'"a,b,c"',
        b"1,2",
        b' [1, {"a": "b", "c": "d"}, 3]',
        b"[1,,2]",
        b"[,1]",
        b"[1,2,]",
    ),
    *(
        b'{,"a":"b"}',
        b'{"a":"b",}',
        b'{"a":"b",,"c":"d"}',
        b'{"a":"b"},',
        b',{"a":"b"}',
        b'{"a":"b","c":"d"',
    ),
    *(
        b'{"a":"b"}{"c":"d","e":"f"}',
        b'{"a":"b","c":NaN}',
        b'{"a":"b,"c":"d"}',
        b'{"a":"b","c":"d"]',
    ),
    *(b'\xef\xbb\xbf{"a":"b","c":"d"}', b'{"a":"b","c":"\xff"}', b",", b"\xef\xbb\xbf"),
]


def corrupt_document(document: bytes, seed: int) -> bytes:
    rng = random.Random(seed)
    offset = rng.randrange(len(document))
    return (
        document[:offset]
        + bytes(rng.choices(b'",\\{}[] ', k=rng.randrange(3)))
        + document[offset + rng.randrange(3) :]
    )


@pytest.mark.parametrize(("commas_at_once", "block_bytes"), [(1, "1m"), (3, "40")])
def test_split_read_matches_whole_file_read(
    spark, configured, tmp_path, commas_at_once, block_bytes
):
    for i, document in enumerate(
        [*DOCUMENTS, *(corrupt_document(EDGE_CASE_JSON, seed) for seed in range(60))]
    ):
        (tmp_path / f"{i}.json").write_bytes(document)
    whole_file_df = read_account_files(spark, str(tmp_path))
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": commas_at_once,
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.maxPartitionNum": 4,
    }
    with configured(spark_conf):
        split_df = read_account_files(spark, str(tmp_path), split_above=0)
    assert {row[1] for row in collect_rows(check_account_files(whole_file_df))} == {
        "ok",
        "empty",
        "not_object",
        "malformed",
    }
    for transform in (
        map_entries,
        check_account_files,
        account_file_faults,
        unloadable_account_files,
    ):
        assert_same_rows(transform(split_df), transform(whole_file_df))


def test_reads_large_and_small_maps_together(spark, tmp_path):
    maps = {
        "large": {f"P{i:06}": f"Smith, {i % 97}" for i in range(50_000)},
        "small": {"P1": "A"},
    }
    for name, accounts in maps.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(accounts))
    parsed_df = read_account_files(spark, str(tmp_path), split_above=1000)
    actual = [
        (Path(file).stem, *entry)
        for file, *entry in collect_rows(map_entries(parsed_df))
    ]
    assert sorted(actual) == [
        (name, *entry) for name, accounts in maps.items() for entry in accounts.items()
    ]
    assert sorted(row[1:] for row in collect_rows(check_account_files(parsed_df))) == [
        ("ok", 1),
        ("ok", 50_000),
    ]
