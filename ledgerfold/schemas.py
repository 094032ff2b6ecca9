"""Column names, table schemas and tolerances shared by the whole library."""

from collections.abc import Mapping

# Absolute tolerances.
EPSILON = 1e-10  # a flow or balance no larger than this is treated as zero
BALANCE_TOLERANCE = 1e-8  # largest change an audit allows in one account's balance
MAGNITUDE_TOLERANCE = (
    1e-6  # largest change an audit allows in the sum of absolute balances
)

DEFAULT_DEPTH = 3  # netting cancels cycles of at most this many accounts

SELL = "SELL"
BUY = "BUY"

# Flows are netted within a book. By default there is one book per product.
BY_PRODUCT = ("product_id",)

TRANSFER_KEY = ("transfer_id", "product_id")
ROUTE = ("acc_from", "acc_to")
FLOW_COLUMNS = ("product_id", "acc_from", "acc_to", "quantity")
EDGE_VALUES_SCHEMA = "acc_from string, acc_to string, quantity double"

# XML element name -> column. Leg elements are validated and transfer elements are written in this order.
ROOT_TAG = "Transfers"
ROW_TAG = "Transfer"
LEG_ELEMENTS = {
    "ProductId": "product_id",
    "PortfolioNumber": "portfolio_number",
    "Quantity": "quantity",
    "Side": "side",
    "TransferId": "transfer_id",
}
TRANSFER_ELEMENTS = {
    "ProductId": "product_id",
    "AccFrom": "acc_from",
    "AccTo": "acc_to",
    "Quantity": "quantity",
    "TransferId": "transfer_id",
}

LEG_COLUMNS = ("product_id", "portfolio_number", "side", "transfer_id", "quantity")

# Input tables: column -> type.
FLOWS_SCHEMA = {
    "product_id": "string",
    "acc_from": "string",
    "acc_to": "string",
    "quantity": "double",
}
DATED_FLOWS_SCHEMA = {**FLOWS_SCHEMA, "booked_at": "timestamp"}
LEGS_SCHEMA = {
    "leg_no": "bigint",
    **dict.fromkeys(LEG_COLUMNS, "string"),
    "booked_at": "timestamp",
}
MAP_ENTRIES_SCHEMA = {
    "entry_no": "bigint",
    "portfolio_number": "string",
    "account": "string",
}
LEG_FILES_SCHEMA = {
    "file_id": "bigint",
    "account_file_id": "bigint",
    "xml_text": "string",
}
ACCOUNT_FILES_SCHEMA = {"account_file_id": "bigint", "json_text": "string"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column -> type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
