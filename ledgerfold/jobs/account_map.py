"""A persisted portfolio-to-account mapping, upserted from account files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from ledgerfold.operators.file_checks import check_account_entries
from ledgerfold.plans.workspace import materialize, scratch_scope
from ledgerfold.sources.account_json import map_entries, parse_account_files
from ledgerfold.sources.store import Batch, KeyedTable, Table

_ACCOUNTS_SCHEMA = "portfolio_number string, account string, account_file_id bigint"
_QUARANTINE_SCHEMA = "account_file_id bigint, portfolio_number string, fault string"


class AccountMap:
    """Stores each portfolio's valid entry from the latest file, regardless of the order in which files are applied.

    Files that are not a single JSON object, and entries whose key or value is not a non-empty string,
    are skipped and recorded in the ``set_aside`` quarantine table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.accounts = KeyedTable(
            spark, f"{path}/accounts", _ACCOUNTS_SCHEMA, ["portfolio_number"]
        )
        self.set_aside = Table(spark, f"{path}/set_aside", _QUARANTINE_SCHEMA)

    def apply(self, files: DataFrame, batch: Batch) -> None:
        """Merge a batch of ``(account_file_id, json_text)`` rows. Replaying a batch is a no-op."""
        if self.accounts.commits.has(batch):
            return
        with scratch_scope(self.spark):
            parsed_maps = materialize(parse_account_files(files))
            invalid_files = parsed_maps.filter("entries IS NULL").selectExpr(
                "account_file_id", "status AS fault"
            )
            faults = check_account_entries(parsed_maps).unionByName(
                invalid_files, allowMissingColumns=True
            )
            self.set_aside.append(faults, batch)
            self.accounts.upsert(self._newer_entries(parsed_maps), batch)

    def read(self) -> DataFrame:
        """Return each portfolio with its account and source file id."""
        return self.accounts.read()

    def _newer_entries(self, parsed_maps: DataFrame) -> DataFrame:
        valid_entries = map_entries(parsed_maps).filter(
            "portfolio_number != '' AND account != ''"
        )
        latest_entries = valid_entries.groupBy("portfolio_number").agg(
            max_by("account", "account_file_id").alias("account"),
            F.max("account_file_id").alias("account_file_id"),
        )
        existing_entries = self.accounts.read(valid_entries.select("portfolio_number"))
        existing_file_ids = existing_entries.selectExpr(
            "portfolio_number", "account_file_id AS held"
        )
        joined = latest_entries.join(existing_file_ids, "portfolio_number", "left")
        return joined.filter("held IS NULL OR account_file_id > held").drop("held")
