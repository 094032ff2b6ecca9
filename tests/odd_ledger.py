"""Generate a small ledger dataset dominated by edge cases.

All data, including the malformed documents, is synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerfold import schemas

PRODUCTS = ["HOT"] * 4 + [None, "", "P1", "p1", "P1 ", "007"]
# U+FF21 sorts before U+1F600 by code point, but after it by UTF-16 code unit.
ACCOUNTS = [
    "HUB",
    "HUB",
    "AC10",
    "AC2",
    "ac2",
    " AC2",
    "",
    "R&D <1>",
    "\uff21",
    "\U0001f600",
    "Dépôt",
    None,
]
PORTFOLIOS = ["F0"] * 6 + [f"F{i}" for i in range(1, 18)] + ["", " F1", "001", "1"]
SIDES = ["buy", "HOLD", " BUY", "", None]
NUMERIC_STRINGS = [
    "5.0",
    " 5\n",
    "+8",
    ".5",
    "5.",
    "2.5E+02",
    "0",
    "-0.0",
    "-25",
    "3e-11",
    "1e999",
    "NaN",
    "-Infinity",
]
NON_NUMERIC_STRINGS = [
    "12,5",
    "1d",
    "0x1p3",
    "1_000",
    "\u0665",
    "e5",
    ".",
    " ",
    "",
    None,
]
QUANTITIES = [
    0.1,
    0.7,
    2.55,
    0.125,
    0.0,
    -0.0,
    -40.0,
    6e-11,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
]

_LEG_FIELDS_XML = "<ProductId>P1</ProductId><PortfolioNumber>F1</PortfolioNumber><Quantity>5</Quantity><Side>BUY</Side>"
_MIXED_CONTENT_XML = " a<![CDATA[<&]]>&#66;<!-- c -->d<b/>e"
_VALID_TRANSFER_XML = (
    f"<Transfer>{_LEG_FIELDS_XML}<TransferId>x</TransferId></Transfer>"
)

XML_DOCUMENTS = [
    "",
    " ",
    "<Transfers/>",
    "<Transfer/>",
    f"<Transfers>{_VALID_TRANSFER_XML}",
    f"<Transfers>{_VALID_TRANSFER_XML}</Transfer>",
    f"<Transfers>{_VALID_TRANSFER_XML} & </Transfers>",
    f"<Transfers>{_VALID_TRANSFER_XML}</Transfers><Transfers/>",
    f"<Transfers>{_VALID_TRANSFER_XML}</Transfers>trailing",
    f"<Transfers>{_VALID_TRANSFER_XML}&unknown;</Transfers>",
    f"<Transfers><Batch>{_VALID_TRANSFER_XML}</Batch></Transfers>",
    f"<Transfers><!-- {_VALID_TRANSFER_XML} --><transfer/></Transfers>",
    f'<?xml version="1.0" encoding="ISO-8859-1"?><Export a="é">{_VALID_TRANSFER_XML.replace("P1", "é")}{_VALID_TRANSFER_XML}{_VALID_TRANSFER_XML}</Export>',
    f"<Transfers>{_VALID_TRANSFER_XML}<Transfer/></Transfers>",
    f"<Transfers><Transfer>{_LEG_FIELDS_XML}<transferid>x</transferid></Transfer></Transfers>",
    f"<Transfers><Transfer>{_LEG_FIELDS_XML}<TransferId/><TransferId>x</TransferId></Transfer></Transfers>",
    f"<Transfers><Transfer>{_LEG_FIELDS_XML}<TransferId><b>x</b>y</TransferId></Transfer></Transfers>",
    f"<Transfers><Transfer><TransferId>{_MIXED_CONTENT_XML}</TransferId>{_LEG_FIELDS_XML}{_VALID_TRANSFER_XML}</Transfer></Transfers>",
    f"<Transfers>{_VALID_TRANSFER_XML.replace('BUY', 'buy').replace('>5<', '>five<')}</Transfers>",
    f"<Transfers>{_VALID_TRANSFER_XML * 700}{_VALID_TRANSFER_XML.replace('BUY', 'BUY ')}</Transfers>",
]

JSON_DOCUMENTS = [
    "",
    "{x",
    "{'F1': 'A'}",
    '{"F1": "A",}',
    '{"F1": "A"} trailing',
    '{"F1": NaN}',
    '{"F1": "tab\there"}',
    "[1]",
    "null",
    '"F1"',
    " {} ",
    '{"": "A"}',
    '{"": 1, "F2": ""}',
    '{"F3": 1, "F4": null, "F5": true, "F6": ["A"], "F7": {"a": 1, "a": 2}, "F8": "1"}',
    '{"F1": 1, "F\\u0031": "AC2", " ": " "}',
    '{"F1": "AC2", "F1": ' + "9" * 5000 + "}",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Return a timestamp on or near an hour, day or ten-minute boundary, or occasionally None."""
    offset = timedelta(
        hours=rng.choice([0, 0, 23, 24, 48, 240]), seconds=rng.choice([0, 0, 300, 600])
    )
    timestamp = (
        datetime(2025, 3, 3, tzinfo=timezone.utc)
        + offset
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    )
    return None if rng.random() < 0.05 else timestamp


def _random_legs(
    rng: random.Random, num_transfers: int, anomaly_rate: float
) -> list[dict]:
    legs = []
    for _ in range(num_transfers):
        shared_fields = {
            "product_id": rng.choice(
                PRODUCTS if anomaly_rate else ["HOT", "HOT", "P1"]
            ),
            "transfer_id": f"T{rng.getrandbits(24)}",
            "quantity": str(rng.randint(1, 4)),
        }
        for side in rng.sample(["SELL", "BUY"], 2):
            leg = {
                **shared_fields,
                "portfolio_number": rng.choice(PORTFOLIOS[:18]),
                "side": side,
            }
            edge_case_values = {
                "product_id": PRODUCTS,
                "portfolio_number": [*PORTFOLIOS, "unknown", None],
                "side": [*SIDES, "SELL", "BUY"],
                "transfer_id": [
                    "0",
                    "0",
                    "",
                    None,
                    *(f"typo{rng.getrandbits(24)}" for _ in range(6)),
                ],
                "quantity": NUMERIC_STRINGS + NON_NUMERIC_STRINGS,
            }
            leg.update(
                {
                    name: rng.choice(values)
                    for name, values in edge_case_values.items()
                    if rng.random() < anomaly_rate
                }
            )
            legs += [leg] * (2 if rng.random() < anomaly_rate else 1)
    rng.shuffle(legs)
    return legs


def legs_to_xml(legs: list[dict]) -> str:
    def serialize_fields(leg: dict) -> str:
        fields = ((tag, leg[column]) for tag, column in schemas.LEG_ELEMENTS.items())
        return "".join(
            f"<{tag}>{escape(text)}</{tag}>" for tag, text in fields if text is not None
        )

    return (
        "<Transfers>\n"
        + "".join(f"  <Transfer>{serialize_fields(leg)}</Transfer>\n" for leg in legs)
        + "</Transfers>\n"
    )


def _random_flow(rng: random.Random) -> tuple:
    quantity = (
        rng.choice(QUANTITIES) if rng.random() < 0.3 else float(rng.randint(1, 9))
    )
    return rng.choice(PRODUCTS), rng.choice(ACCOUNTS), rng.choice(ACCOUNTS), quantity


def write_edge_case_ledger(output_dir, seed: int = 7, empty: bool = False) -> str:
    rng = random.Random(seed)
    ledger = [_random_flow(rng) for _ in range(500)]
    ledger += [
        ("NO ACCOUNTS", None, None, 1.0),
        ("DUST", "A", "B", 1e-10),
        *[("DUST", "B", "C", 6e-11)] * 2,
    ]
    ledger += [("RING", f"R{i}", f"R{(i + 1) % 12}", 3.0 + i % 2) for i in range(12)]
    ledger += [("CHAIN", f"C{i}", f"C{i + 1}", 2.0) for i in range(12)]
    valid_map = json.dumps(
        {
            portfolio: rng.choice(["A", "B", "C", "D", "E"])
            for portfolio in PORTFOLIOS[:18]
        }
    )
    maps = [valid_map, *JSON_DOCUMENTS, valid_map.replace('"F9"', '"other"')]
    deliveries = [(0, text) for text in XML_DOCUMENTS]
    deliveries += [(0, legs_to_xml(_random_legs(rng, 6, 0.03))) for _ in range(25)]
    deliveries += [
        (map_id, legs_to_xml(_random_legs(rng, 25, 0)))
        for map_id in [0, 0, None, 99, *range(len(maps))]
    ]
    deliveries.append(deliveries[-1])
    legs = [
        (*map(leg.get, schemas.LEG_COLUMNS), _random_timestamp(rng))
        for leg in _random_legs(rng, 400, 0.1)
    ]
    entries = [
        (portfolio, rng.choice(ACCOUNTS))
        for portfolio in PORTFOLIOS + rng.sample(PORTFOLIOS, 12)
    ]

    def add_row_ids(rows):
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    tables = {
        "paired_flows": (
            schemas.DATED_FLOWS_SCHEMA,
            [(*flow, _random_timestamp(rng)) for flow in ledger],
        ),
        "custodian_flows": (
            schemas.FLOWS_SCHEMA,
            ledger[15:] + ledger[-3:] + [_random_flow(rng) for _ in range(10)],
        ),
        "transfer_legs": (schemas.LEGS_SCHEMA, add_row_ids(legs)),
        "portfolio_accounts": (
            schemas.MAP_ENTRIES_SCHEMA,
            add_row_ids([*entries, ("F0", "HUB"), ("F3", None)]),
        ),
        "transfer_files": (schemas.LEG_FILES_SCHEMA, add_row_ids(deliveries)),
        "account_files": (schemas.ACCOUNT_FILES_SCHEMA, list(enumerate(maps))),
    }
    for name, (columns, rows) in tables.items():
        rng.shuffle(rows)
        records = (
            [] if empty else [dict(zip(columns, row, strict=True)) for row in rows]
        )
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
