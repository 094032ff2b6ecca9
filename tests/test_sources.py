"""Tests for reading and writing files on disk. The malformed documents are synthetic test data."""

import random
import struct
import tracemalloc
import uuid
from pathlib import Path
from urllib.parse import unquote
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold import schemas
from ledgerfold.errors import InvalidInputError
from ledgerfold.operators.file_checks import (
    check_account_files,
    check_leg_files,
    find_leg_file_faults,
)
from ledgerfold.operators.flows import stamp_batch_id
from ledgerfold.queries import netting
from ledgerfold.sources import leg_files
from ledgerfold.sources.account_files import read_account_files
from ledgerfold.sources.account_json import map_entries, parse_map
from ledgerfold.sources.documents import parse_documents
from ledgerfold.sources.leg_files import read_leg_files
from ledgerfold.sources.leg_xml import LegReader, one_row_per_file, parse_legs, raw_legs
from ledgerfold.sources.transfer_xml import read_transfers_xml, write_transfers_xml
from tests import brute_force
from tests.odd_ledger import XML_DOCUMENTS, legs_to_xml
from tests.support import assert_same_rows, flows, collect_rows, read_parquet_rows


def rows_by_filename(df) -> dict[str, tuple]:
    return {
        unquote(uri.rsplit("/", 1)[1]): tuple(values)
        for uri, *values in collect_rows(df)
    }


def make_large_xml(**overrides) -> str:
    legs = [
        {
            "product_id": "Dépôt",
            "portfolio_number": "F",
            "quantity": str(n),
            "side": "BUY",
            "transfer_id": f"T{n}",
        }
        for n in range(300)
    ]
    for field, (index, text) in overrides.items():
        legs[index][field] = text
    return legs_to_xml(legs)


def test_discovers_files_by_extension_and_reports_empty_files(spark, tmp_path):
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "a.XML").write_text(make_large_xml())
    (tmp_path / "b.xml").write_text("")
    (tmp_path / "c.json").write_text('{"007": "A", "007": "B"}')
    (tmp_path / "d.json").write_text("")
    (tmp_path / "e.json").write_bytes(b'{"F": "\xff"}')
    leg_files_df = read_leg_files(spark, str(tmp_path))
    account_files_df = read_account_files(spark, str(tmp_path))
    assert rows_by_filename(check_leg_files(leg_files_df)) == {
        "a.XML": ("ok", 300),
        "b.xml": ("malformed", None),
    }
    assert rows_by_filename(check_account_files(account_files_df)) == {
        "c.json": ("ok", 1),
        "d.json": ("malformed", None),
        "e.json": ("malformed", None),
    }
    assert rows_by_filename(map_entries(account_files_df)) == {"c.json": ("007", "B")}


def test_small_files_are_batched_into_few_tasks(spark, configured, tmp_path):
    for i in range(200):
        (tmp_path / f"{i}.xml").write_text("<Transfers/>")
        (tmp_path / f"{i}.json").write_text("{}")
    with configured({"spark.sql.files.maxPartitionBytes": "16m"}):
        for read in (read_leg_files, read_account_files):
            parsed_df = read(spark, str(tmp_path))
            assert parsed_df.count() == 200
            assert len(parsed_df.inputFiles()) <= 10


@pytest.mark.parametrize(
    ("read", "suffix", "contents"),
    [
        (
            read_leg_files,
            "xml",
            [make_large_xml().encode(), "<Transfers/>".encode("utf-16"), b"<cut", b""],
        ),
        (
            read_account_files,
            "json",
            [b'{"007": "A", "007": "B"}', b'{"F": "\xff"}', b""],
        ),
    ],
    ids=["legs", "maps"],
)
def test_parquet_bundle_matches_individual_files(
    spark, tmp_path, read, suffix, contents
):
    files = [(f"day/{i}.{suffix}", content) for i, content in enumerate(contents)]
    (tmp_path / "day").mkdir()
    for name, content in files:
        (tmp_path / name).write_bytes(content)
    bundle_df = spark.createDataFrame(files, "path string, content binary")
    bundle_df.write.parquet(f"{tmp_path}/day.{suffix}.parquet")
    assert rows_by_filename(
        read(spark, f"{tmp_path}/day.{suffix}.parquet")
    ) == rows_by_filename(read(spark, f"{tmp_path}/day"))
    bundle_df.limit(0).write.parquet(f"{tmp_path}/empty.{suffix}.parquet")
    for name in ("empty", "absent"):
        with pytest.raises(InvalidInputError, match="bundle"):
            read(spark, f"{tmp_path}/{name}.{suffix}.parquet")


@pytest.mark.parametrize("name", ["legs.csv", "absent.xml"])
def test_rejects_path_without_xml_files(spark, tmp_path, name):
    (tmp_path / "legs.csv").write_text("1,2")
    with pytest.raises(InvalidInputError, match=".xml files"):
        read_leg_files(spark, str(tmp_path / name))


def test_arrow_batch_size_is_bounded_for_large_partitions(spark, monkeypatch):
    def measure_largest_batch(batches):
        yield pa.record_batch({"bytes": [max(batch.nbytes for batch in batches)]})

    files_df = (
        spark.newSession()
        .range(4000, numPartitions=1)
        .selectExpr("id", "rpad(string(id), 10000, 'x') AS text")
    )
    map_in_arrow = type(files_df).mapInArrow
    monkeypatch.setattr(
        type(files_df),
        "mapInArrow",
        lambda df, *_: map_in_arrow(df, measure_largest_batch, "bytes bigint"),
    )
    assert (
        parse_documents(files_df, "text", lambda text: (len(text),), "size int")
        .first()
        .bytes
        < 3 << 20
    )


@pytest.mark.parametrize("split_bytes", [4096, 1 << 27])
def test_split_read_matches_whole_file_read(
    spark, configured, monkeypatch, tmp_path, split_bytes
):
    monkeypatch.setattr(leg_files, "_PART_BYTES", 2000)
    monkeypatch.setattr(
        leg_files, "_SKIP_LONG_PIECES", dict.fromkeys(leg_files._SKIP_LONG_PIECES, 3000)
    )
    read_parts = leg_files._read_parts
    paths_by_delimiter = {}
    monkeypatch.setattr(
        leg_files,
        "_read_parts",
        lambda *args: paths_by_delimiter.update({args[2]: args[1]})
        or read_parts(*args),
    )
    valid_xml = make_large_xml()
    files_with_legs = {
        "sound [1] %20 é.xml": valid_xml.encode(),
        "faulty.xml": make_large_xml(side=(150, "HOLD"), quantity=(290, None)).encode(),
        "declared.xml": f'<?xml version="1.0" encoding="UTF-8"?>\n<!-- a-b -->{valid_xml}'.encode(
            "utf-8-sig"
        ),
        "ending.xml": f"{valid_xml}<!-- end of export </Transfer> -->".encode(),
        "remarks.xml": valid_xml.replace(
            "</Transfer>", "</Transfer><!-- <Transfer></Transfer> -->"
        ).encode(),
        "spaced.xml": valid_xml.replace("</Transfer>", "</Transfer >").encode(),
        "latin.xml": f'<?xml version="1.0" encoding="ISO-8859-1"?>{valid_xml}'.encode(
            "latin-1"
        ),
        "wide.xml": valid_xml.encode("utf-16"),
        "entities.xml": f'<!DOCTYPE Transfers [<!ENTITY b "BUY">]>{valid_xml.replace("BUY", "&b;")}'.encode(),
        "namespace.xml": valid_xml.replace(
            "<Transfers>", '<Transfers xmlns="urn:x">'
        ).encode(),
    }
    other_files = {
        "slash.xml": f"{valid_xml}/".encode(),
        "commented.xml": f"<Transfers><Transfer></Transfer><!-- {valid_xml} --></Transfers>".encode(),
        "nested.xml": f"<Export>{valid_xml}</Export>".encode(),
        "twice.xml": (valid_xml + valid_xml).encode(),
        "unclosed.xml": valid_xml.removesuffix("\n</Transfers>\n").encode(),
        "other_end.xml": valid_xml.replace("</Transfers>", "</Export>").encode(),
        "extra_end.xml": (valid_xml + "</Transfer>").encode(),
        "ampersand.xml": valid_xml.replace("T200", "T&200").encode(),
        **{f"odd{i}.xml": text.encode() for i, text in enumerate(XML_DOCUMENTS)},
    }
    for name, content in {**files_with_legs, **other_files}.items():
        (tmp_path / name).write_bytes(content)

    whole_df = read_leg_files(spark, str(tmp_path))
    expected = [
        transform(whole_df).collect() for transform in (raw_legs, one_row_per_file)
    ]
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        }
    ):
        parts_df = (
            read_leg_files(spark, str(tmp_path), split_above=0)
            .select(*whole_df.columns)
            .cache()
        )
        assert_same_rows(raw_legs(parts_df), expected[0])
        assert_same_rows(one_row_per_file(parts_df).collect(), expected[1])
        assert rows_by_filename(find_leg_file_faults(parts_df))["faulty.xml"] == (
            "bad_side",
            150,
            "Side",
        )
        later_parts_df = parts_df.filter("first_index > 0 AND leg_count = 300")
        assert (
            rows_by_filename(later_parts_df.select("file_id")).keys()
            == files_with_legs.keys()
        )
        assert parts_df.filter("size(legs) > 60").isEmpty()
        assert {
            Path(path).name for path in paths_by_delimiter[b"/"]
        } & files_with_legs.keys() == {"wide.xml", "spaced.xml"}
        parts_df.unpersist()


def test_recovers_from_splits_inside_comments_without_streaming_whole_file(
    spark, monkeypatch, tmp_path
):
    parse_runs = leg_files._parse_runs
    max_run_lengths = []

    def parse_runs_spy(parts_df):
        max_run_lengths.append(
            max(size for _, size in collect_rows(parts_df.groupBy("run").count()))
        )
        return parse_runs(parts_df)

    monkeypatch.setattr(leg_files, "_PART_BYTES", 2000)
    monkeypatch.setattr(leg_files, "_parse_runs", parse_runs_spy)
    fragments = make_large_xml().split("<Transfer>")
    comments = "<!-- <Transfer>é</Transfer> -->" * 9
    xml_with_comments = "<Transfer>".join(
        fragment + comments * (i % 7 == 0) for i, fragment in enumerate(fragments)
    )
    prolog = '<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE Transfers>'
    (tmp_path / "bulk.xml").write_bytes((prolog + xml_with_comments).encode("latin-1"))
    legs_df = raw_legs(read_leg_files(spark, str(tmp_path), split_above=0)).select(
        "leg_index", "product_id", "quantity"
    )
    assert_same_rows(legs_df, [(i, "Dépôt", str(i)) for i in range(300)])
    assert len(max_run_lengths) == 1 and max_run_lengths[0] < 10


@pytest.mark.parametrize("opening", [b"<Transfers>", b"<Export><Day><Transfers>"])
def test_streaming_parser_uses_bounded_memory(opening):
    reader = LegReader()
    legs_xml = make_large_xml().encode()[len("<Transfers>") : -len("</Transfers>\n")]
    reader.read(opening)
    tracemalloc.start()
    assert not any(reader.read(legs_xml)[0] for _ in range(60))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 25 * len(legs_xml)


CORRUPTION_FRAGMENTS = [
    *"<>&/ \t\r\n\x00\x0b\x85\ufffeé",
    "",
    "]]>",
    "&amp;",
    "<!--",
    "-->",
    "<a/>",
    "<Transfer>",
    "</Transfers>",
]


@settings(database=None, deadline=None, derandomize=True, max_examples=2000)
@given(
    st.booleans(),
    st.lists(
        st.tuples(
            st.floats(0, 1), st.integers(0, 2), st.sampled_from(CORRUPTION_FRAGMENTS)
        ),
        max_size=2,
    ),
)
def test_parse_legs_matches_reference_parser_on_corrupted_xml(
    has_declaration, mutations
):
    legs = [dict.fromkeys(schemas.LEG_COLUMNS, "some text in a field")] * 2
    document = (
        '<?xml version="1.0" encoding="UTF-8"?>\n' * has_declaration + legs_to_xml(legs)
    )
    for relative_offset, delete_count, fragment in mutations:
        offset = int(relative_offset * len(document))
        document = document[:offset] + fragment + document[offset + delete_count :]
    reference_legs = brute_force.parse_xml_legs(document)
    expected = reference_legs and [
        tuple(map(leg.get, brute_force.FIELDS)) for leg in reference_legs
    ]
    assert parse_legs(document)[1] == parse_legs(document.encode())[1] == expected


def test_text_and_numbers_round_trip_through_xml(spark, tmp_path):
    texts = [
        "",
        " ",
        " padded ",
        "007",
        "a\r\nb\tc\r",
        "\n",
        "<&>]]>\"'",
        "&amp;",
        "null",
        "NaN",
    ]
    texts += ["口座\U0001f600", "\x85\x7f ", "</Transfer>", "<!-- x", "x" * 100_000]
    rng = random.Random(3)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)] + [
        5e-324,
        1e15,
        0.1,
        2e23,
        0.0,
    ]
    lossless_rows = [(text, text, text, 1.0) for text in texts] + [
        ("P", "A", "B", qty) for qty in numbers if qty == qty
    ]
    lossy_rows = [
        (None, None, "a\x00b\x1f\ufffe", float("nan")),
        (None, None, None, float("-inf")),
    ]
    write_transfers_xml(
        stamp_batch_id(flows(spark, lossless_rows + lossy_rows), "batch"), str(tmp_path)
    )
    expected = lossless_rows + [
        (None, None, "a\ufffdb\ufffd\ufffd", None),
        (None, None, None, None),
    ]
    actual = collect_rows(read_transfers_xml(spark, str(tmp_path)))
    assert sorted(actual, key=repr) == sorted(
        ((*row, "batch") for row in expected), key=repr
    )


@pytest.mark.parametrize("ledger_text", ["", "A>B 34"])
def test_xml_output_is_well_formed_and_overwrites_previous_output(
    spark, tmp_path, ledger_text
):
    write_transfers_xml(stamp_batch_id(flows(spark, "X>Y 1")), str(tmp_path))
    ledger_df = stamp_batch_id(flows(spark, ledger_text).repartition(5), "batch")
    assert Path(write_transfers_xml(ledger_df, str(tmp_path))) == tmp_path / "current"

    roots = [
        ElementTree.parse(path).getroot()
        for path in (tmp_path / "current").rglob("*.xml")
    ]
    assert {root.tag for root in roots} == {"Transfers"}
    written_rows = [
        (row.tag, [(field.tag, field.text) for field in row])
        for root in roots
        for row in root
    ]
    fields = [
        ("ProductId", "P"),
        ("AccFrom", "A"),
        ("AccTo", "B"),
        ("Quantity", "34.0"),
        ("TransferId", "batch"),
    ]
    assert written_rows == ([("Transfer", fields)] if ledger_text else [])
    assert_same_rows(read_transfers_xml(spark, str(tmp_path)), ledger_df)


def test_full_ledger_round_trips_through_xml(spark, ledger):
    actual = collect_rows(netting.write_transfers_xml(spark, ledger))
    input_rows = read_parquet_rows(ledger, "paired_flows", schemas.FLOWS_SCHEMA)
    expected = [
        (
            *(text or None for text in row[:3]),
            brute_force.parse_finite_number(str(row[3])),
        )
        for row in input_rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert len({uuid.UUID(row[4]) for row in actual}) == 1


def test_parse_map_reports_excessive_nesting_as_too_deep():
    assert parse_map('{"F": ' + "[" * 200_000 + "]" * 200_000 + "}") == (
        "too_deep",
        None,
    )


def test_parse_map_replaces_unpaired_surrogates():
    assert parse_map(r'{"\ud800": "😀", "F": "\udc00"}') == (
        "ok",
        [("\ufffd", "\U0001f600"), ("F", "\ufffd")],
    )
