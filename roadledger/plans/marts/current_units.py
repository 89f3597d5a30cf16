"""A persisted table with the latest record for each vehicle."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions import predicates as P
from roadledger.schemas import RECORD_SCHEMAS, UNIT_KEY
from roadledger.session import run_concurrently
from roadledger.sources.stored_tables import BatchTable, KeyedTable

_SCHEMA = RECORD_SCHEMAS["units"]
# Keep the latest record, breaking ties by highest severity and then by the remaining columns.
_PRIORITY_COLUMNS = [
    "received_ts",
    "death_cnt",
    "tot_injry_cnt",
    "veh_make_id",
    "veh_dmag_scl_1_id",
]
UNIT_PRECEDENCE = _PRIORITY_COLUMNS + [
    name for name in _SCHEMA.names if name not in UNIT_KEY + _PRIORITY_COLUMNS
]


class CurrentUnits:
    """Merges duplicate and amended `units` rows into one row per crash and unit number.

    Precedence depends only on row content, so merges are idempotent and order-independent. The cost
    of a merge is proportional to the batch size, regardless of which crashes it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._quarantine = BatchTable(spark, f"{folder}/quarantine", _SCHEMA)
        versions = BatchTable(spark, f"{folder}/units", _SCHEMA)
        self._table = KeyedTable(versions, UNIT_KEY, UNIT_PRECEDENCE)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch and quarantine rows with a null key. Usable as a `foreachBatch` callback.

        `batch_id` prevents a replayed batch from quarantining its rows again.
        """
        batch_df = batch_df.select(_SCHEMA.names)
        run_concurrently(
            self._spark,
            lambda: self._quarantine.write_once(
                batch_df.filter(~P.has_unit_key()), batch_id
            ),
            lambda: self._table.upsert(batch_df.filter(P.has_unit_key())),
        )

    def read(self, *columns: str) -> DataFrame:
        """Read the table as of the last completed merge. Passing `columns` can be much cheaper."""
        return self._table.read(*columns)

    def compact(self) -> None:
        """Compact the table with a full rewrite, which is worthwhile before repeated reads."""
        self._table.compact()

    def quarantine(self) -> DataFrame:
        """Return the records quarantined for having a null key."""
        return self._quarantine.read()

    def superseded(self) -> list[str]:
        """Return the paths of superseded data, for a retention policy to remove."""
        return self._table.superseded()
