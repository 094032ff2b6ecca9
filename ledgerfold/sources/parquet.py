"""Read the Parquet input tables of a ledger folder and validate them against their schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerfold import schemas
from ledgerfold.errors import InvalidInputError


def read_table(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read the given columns and cast them to the given types. Raise ``InvalidInputError`` if any is missing."""
    df = spark.read.parquet(path)
    if missing := [name for name in columns if name not in df.columns]:
        raise InvalidInputError(f"{path} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def read_flows(spark: SparkSession, path: str) -> DataFrame:
    """Read already paired transfers: product, delivering account, receiving account and quantity."""
    return read_table(spark, path, schemas.FLOWS_SCHEMA)


def _repartition_for_parsing(documents: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, since documents compress well but parse slowly."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents
        if documents.rdd.getNumPartitions() >= parallelism
        else documents.repartition(parallelism, key)
    )


def is_bundle(path: str | list[str], suffix: str) -> bool:
    """Return whether the path is a *bundle*: a ``<name>.<suffix>.parquet`` table storing many small files as rows."""
    return isinstance(path, str) and path.rstrip("/").endswith(f".{suffix}.parquet")


def read_bundle(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and binary ``content`` of each file in a bundle, without per-file listing or opening."""
    try:
        files = read_table(spark, path, {"path": "string", "content": "binary"})
    except AnalysisException as error:
        raise InvalidInputError(f"Expected a bundle of files at {path}") from error
    if files.isEmpty():
        raise InvalidInputError(f"The bundle {path} holds no files")
    return _repartition_for_parsing(files, "path")


class LedgerFolder:
    """A folder of input tables, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.flows_path = f"{path}/paired_flows.parquet"

    def _read(self, name: str, columns: dict[str, str]) -> DataFrame:
        return read_table(self.spark, f"{self.path}/{name}.parquet", columns)

    def legs(self) -> DataFrame:
        """Read the feed of raw legs, numbered in arrival order by ``leg_no``."""
        return self._read("transfer_legs", schemas.LEGS_SCHEMA)

    def map_entries(self) -> DataFrame:
        """Read the feed's portfolio-to-account mappings. A later ``entry_no`` overrides an earlier one."""
        return self._read("portfolio_accounts", schemas.MAP_ENTRIES_SCHEMA)

    def flows(self) -> DataFrame:
        """Read the internal ledger of paired transfers."""
        return read_flows(self.spark, self.flows_path)

    def dated_flows(self) -> DataFrame:
        """Read the internal ledger with its booking timestamps."""
        return read_table(self.spark, self.flows_path, schemas.DATED_FLOWS_SCHEMA)

    def custodian_flows(self) -> DataFrame:
        """Read the custodian's records of the same transfers."""
        return self._read("custodian_flows", schemas.FLOWS_SCHEMA)

    def leg_files(self) -> DataFrame:
        """Read delivered XML files, one per row, each referencing the account file to process it with."""
        return _repartition_for_parsing(
            self._read("transfer_files", schemas.LEG_FILES_SCHEMA), "file_id"
        )

    def account_files(self) -> DataFrame:
        """Read delivered JSON account maps, one per row."""
        return self._read("account_files", schemas.ACCOUNT_FILES_SCHEMA)
