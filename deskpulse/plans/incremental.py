"""Incremental refresh of ``fct_tickets`` from batches of changed and new tickets.

The mart is maintained over the *ticket state*: the export with every batch
merged in, latest exported version per ticket (see
``exports.upsert_ticket_updates``). Both the state and the mart are stored
partitioned by ``ticket_month``. An index lists the months of each ticket id, in
blocks of neighbouring ids. Applying a batch:

1. looks up the months of the batch's ticket ids, in their blocks of the index;
2. takes the stored rows of these ids from the months touched, where replaced
   rows can be and where new ones land. Ids are told by a hash, so a few other
   tickets come along, which changes nothing;
3. merges them with the batch, keeping each id's latest version;
4. overwrites the months touched, and only those partitions (dynamic partition
   overwrite), with these rows and the others that they had.

Only changed tickets are shuffled, and no rows by month: each task writes a file
for every month it has rows of.

New months of an id are added to the index before its rows are stored there, and
nothing is ever taken out: an entry that no longer holds costs one month
rewritten in vain.

Every stored month also holds one marker row that readers skip, so a month that
lost all its rows is overwritten like any other. A ticket's mart row depends
only on its own row and the platform tables, so rebuilding a month needs nothing
from other months. The platform tables and the lookup are fingerprinted; when
the fingerprint changes the mart is rebuilt in full. The mart is written before
the state, without a fingerprint until both are done, and the touched months are
noted before either. So a batch that stopped is repaired by running it again, and
rerunning a batch that did complete changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.config import DEFAULT_SETTINGS, Settings
from deskpulse.functions import month_start, serial_to_timestamp
from deskpulse.operators.exports import RAW_TICKET_COLUMNS, in_slots, latest_versions, slots_of, upsert_ticket_updates
from deskpulse.plans.models import SupportModels
from deskpulse.sources import gathered_by, is_written, new_run_dir, overwrite_partitions, table_writer, write_mart

MONTH = "ticket_month"
# False in the marker row of each stored month.
LIVE = "_live"
STATE_COLUMNS = RAW_TICKET_COLUMNS + ("exported_at",)
# Ticket ids in one block of the index.
ID_BLOCK = 1_000_000
INDEX_SCHEMA = f"ticket_id long, {MONTH} timestamp_ntz, id_block long"


def in_months(months: DataFrame) -> Column:
    """A partition filter for the listed months; their number is bounded by the calendar."""
    found = [row[0] for row in months.select(MONTH).distinct().collect()]
    listed = [F.lit(m.isoformat(sep=" ")).cast("timestamp_ntz") for m in found if m is not None]
    chosen = F.col(MONTH).isin(*listed) if listed else F.lit(False)
    return F.coalesce(chosen, F.lit(False)) | (F.col(MONTH).isNull() if None in found else F.lit(False))


def with_markers(rows: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Rows to store, and for each month (by default each one that has rows) its marker."""
    months = (rows if months is None else months).select(MONTH).distinct()
    return rows.withColumn(LIVE, F.lit(True)).unionByName(months.withColumn(LIVE, F.lit(False)), allowMissingColumns=True)


def read_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored rows of a table with this schema, without the markers."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(LIVE, T.BooleanType())])).parquet(path)
    return stored.where(LIVE).select(*schema.fieldNames())


def _with_month(raw_rows: DataFrame) -> DataFrame:
    """Raw ticket rows with the ``ticket_month`` their staged form falls in."""
    return raw_rows.withColumn(MONTH, month_start(serial_to_timestamp("created_at")).cast("timestamp_ntz"))


def platform_fingerprint(models: SupportModels) -> DataFrame:
    """One row of order-independent hashes of the platform tables and the lookup."""
    tables = {
        "partners": models.sources.partners,
        "relationship_managers": models.sources.relationship_managers,
        "entities": models.sources.entities,
        "investors": models.sources.investors,
        "partner_label_map": models.sources.partner_label_map,
    }
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("hash"),
        ).select(F.lit(name).alias("table"), "rows", F.col("hash").cast("string").alias("hash"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class FctTicketsMart:
    """A stored ``fct_tickets`` mart and its ticket state, kept in one folder."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        mart_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        paths: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.models = SupportModels(spark, source_dir, settings, paths)
        self.mart_path = os.path.join(mart_dir, "fct_tickets")
        self.state_path = os.path.join(mart_dir, "ticket_state")
        self.index_path = os.path.join(mart_dir, "ticket_months")
        self.fingerprint_path = os.path.join(mart_dir, "platform_fingerprint")
        self._fct_schema = None
        self._state_schema = None

    # building blocks -----------------------------------------------------
    def fct_of(self, state_rows: DataFrame) -> DataFrame:
        """Mart rows for some ticket-state rows (their ``exported_at`` dropped)."""
        m = self.models
        staged = m.staged_tickets_of(state_rows.select(*RAW_TICKET_COLUMNS))
        return m.fct_for(staged)

    @property
    def fct_schema(self):
        if self._fct_schema is None:
            self._fct_schema = self.fct_of(self.models.sources.tickets.limit(0)).schema
        return self._fct_schema

    @property
    def state_schema(self):
        if self._state_schema is None:
            src = self.models.sources
            self._state_schema = _with_month(upsert_ticket_updates(src.tickets, src.ticket_updates)).schema
        return self._state_schema

    def read_mart(self) -> DataFrame:
        return read_months(self.spark, self.mart_path, self.fct_schema)

    def read_state(self) -> DataFrame:
        return read_months(self.spark, self.state_path, self.state_schema)

    def fingerprint_changed(self) -> bool:
        """Whether a platform table differs from what the stored tables were built with."""
        if not is_written(self.spark, self.fingerprint_path):
            return True
        current = platform_fingerprint(self.models)
        stored = self.spark.read.parquet(self.fingerprint_path)
        cols = ["table", "rows", "hash"]
        return bool(current.select(cols).exceptAll(stored.select(cols)).limit(1).count()) or bool(
            stored.select(cols).exceptAll(current.select(cols)).limit(1).count()
        )

    def write_fingerprint(self, known: bool = True) -> None:
        """Note what the mart was built with, or that this is not known."""
        platform_fingerprint(self.models).where(F.lit(known)).write.mode("overwrite").parquet(self.fingerprint_path)

    # jobs ----------------------------------------------------------------
    def build(self, raw_tickets: DataFrame | None = None) -> DataFrame:
        """Full build: the state is the deduplicated export; the mart is built from it."""
        self.build_state(raw_tickets)
        self.rebuild_from_state()
        self.write_fingerprint()
        return self.read_mart()

    def build_state(self, raw_tickets: DataFrame | None = None) -> None:
        """Store the ticket state and its index alone, for callers that keep no mart."""
        raw = self.models.sources.tickets if raw_tickets is None else raw_tickets
        empty_updates = self.models.sources.ticket_updates.limit(0)
        state = _with_month(upsert_ticket_updates(raw, empty_updates))
        write_mart(with_markers(state), self.state_path, (MONTH,))
        self._index(self.read_state(), "overwrite")

    def rebuild_from_state(self) -> None:
        """Rebuild every month of the mart from the stored state."""
        state = self.read_state()
        fct = with_markers(self.fct_of(state), state)
        write_mart(fct, self.mart_path, (MONTH,))

    def _index(self, rows: DataFrame, mode: str) -> None:
        """Note in which months rows are."""
        entries = rows.select("ticket_id", MONTH, F.floor(F.col("ticket_id") / ID_BLOCK).alias("id_block")).distinct()
        table_writer(gathered_by(entries, "id_block")).mode(mode).partitionBy("id_block").parquet(self.index_path)

    def stored_months(self, ids: DataFrame) -> DataFrame:
        """The months that can have rows of some tickets (column ``_id``)."""
        blocks = [r[0] for r in ids.select(F.floor(F.col("_id") / ID_BLOCK)).distinct().collect()]
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(self.index_path).where(F.col("id_block").isin(blocks))
        return index.join(ids, index.ticket_id == ids._id, "left_semi").select(MONTH)

    def stored_rows(self, ids: DataFrame) -> DataFrame:
        """The stored state rows in the slots of some tickets (column ``_id``), from the months that can have them."""
        return in_slots(self.read_state().where(in_months(self.stored_months(ids))), slots_of(ids))

    def apply(self, raw_updates: DataFrame, with_mart: bool = True, touched_path: str | None = None) -> DataFrame:
        """Apply one batch of update rows; returns the months it touched (one column).

        With ``with_mart`` false only the ticket state is maintained. A caller
        that keeps more tables by month names a ``touched_path`` of the batch's
        own: when the batch is run again, months that it touched before the stop
        are touched again. That caller also writes the fingerprint, at its end.
        """
        rebuild = with_mart and self.fingerprint_changed()
        months = self._merge_state(raw_updates, with_mart and not rebuild, touched_path)
        if rebuild:
            self.rebuild_from_state()
            if touched_path is None:
                self.write_fingerprint()
        return months

    def _merge_state(self, raw_updates: DataFrame, rewrite_mart: bool, touched_path: str | None) -> DataFrame:
        spark = self.spark
        batch_path = new_run_dir(spark, "fct_tickets_batch")
        touched_path = touched_path or os.path.join(batch_path, "months")
        updates = _with_month(raw_updates.select(*RAW_TICKET_COLUMNS, F.col("exported_at").cast("timestamp_ntz")))
        ids = updates.select(F.col("ticket_id").alias("_id")).distinct()
        updates.select(MONTH).unionByName(self.stored_months(ids)).distinct().write.mode("append").parquet(touched_path)
        months = spark.read.parquet(touched_path).distinct()
        self._index(updates, "append")
        slots_of(ids).write.parquet(os.path.join(batch_path, "slots"))
        slots = spark.read.parquet(os.path.join(batch_path, "slots"))
        state = self.read_state().where(in_months(months))
        merged = latest_versions(in_slots(state, slots).select(*STATE_COLUMNS).unionByName(updates.select(*STATE_COLUMNS)))
        # Written once, since both tables take these rows and the state is replaced.
        table_writer(_with_month(merged)).parquet(os.path.join(batch_path, "merged"))
        merged = spark.read.parquet(os.path.join(batch_path, "merged"))
        if rewrite_mart:
            # Without a fingerprint, a run after a stop in between rebuilds the mart from the state.
            self.write_fingerprint(known=False)
            mart = in_slots(self.read_mart_months(months), slots, inside=False).unionByName(self.fct_of(merged))
            overwrite_partitions(with_markers(mart, months), self.mart_path, (MONTH,))
        state = in_slots(state, slots, inside=False).unionByName(merged)
        overwrite_partitions(with_markers(state, months), self.state_path, (MONTH,))
        if rewrite_mart:
            self.write_fingerprint()
        return months

    def read_mart_months(self, months: DataFrame) -> DataFrame:
        """The stored mart rows of some months (partition-pruned)."""
        return self.read_mart().where(in_months(months))


def incremental_refresh_fct_tickets(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the mart from the export, then refresh it with the update batches."""
    mart = FctTicketsMart(spark, source_dir, new_run_dir(spark, "fct_tickets_mart"), settings)
    mart.build()
    mart.apply(mart.models.sources.ticket_updates)
    return mart.read_mart()
