"""Explicit schemas of the raw exports.

Serial-date columns are listed separately: exports written from a
spreadsheet may carry them as numbers or as text, and both are accepted.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKETS = _schema(
    ("ticket_id", _L),
    ("requester_email", _S),
    ("requester_name", _S),
    ("subject", _S),
    ("status", _S),
    ("priority", _S),
    ("created_at", _D),
    ("resolved_at", _S),
    ("tags", _S),
    ("partner_label", _S),
)

TICKET_UPDATES = _schema(*[(f.name, f.dataType) for f in TICKETS.fields], ("exported_at", T.TimestampNTZType()))

TICKET_MESSAGES = _schema(
    ("message_id", _L), ("ticket_id", _L), ("kind", _S), ("sent_at", T.TimestampNTZType())
)

EXPORT_MANIFEST = _schema(("batch_id", _L), ("ticket_id", _L), ("exported_at", T.TimestampNTZType()))

PARTNERS = _schema(("partner_id", _S), ("partner_name", _S), ("partner_type", _S))

PARTNER_LABEL_MAP = _schema(
    ("partner_label_normalised", _S), ("partner_id", _S), ("canonical_partner_name", _S)
)

RELATIONSHIP_MANAGERS = _schema(("rm_id", _S), ("partner_id", _S), ("name", _S), ("email", _S))

ENTITIES = _schema(
    ("entity_id", _S), ("entity_name", _S), ("partner_id", _S), ("entity_type", _S), ("kyc_status", _S)
)

INVESTORS = _schema(
    ("investor_id", _S),
    ("user_id", _S),
    ("email", _S),
    ("full_name", _S),
    ("entity_id", _S),
    ("country", _S),
    ("created_at", _D),
    ("relationship_manager_id", _S),
)

FUND_CLOSES = _schema(
    ("close_id", _S),
    ("fund_id", _S),
    ("fund_name", _S),
    ("partner_id", _S),
    ("close_number", _I),
    ("scheduled_close_date", _D),
    ("close_status", _S),
    ("total_committed_aum", _D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "tickets": TICKETS,
    "ticket_updates": TICKET_UPDATES,
    "ticket_messages": TICKET_MESSAGES,
    "export_manifest": EXPORT_MANIFEST,
    "partners": PARTNERS,
    "partner_label_map": PARTNER_LABEL_MAP,
    "relationship_managers": RELATIONSHIP_MANAGERS,
    "entities": ENTITIES,
    "investors": INVESTORS,
    "fund_closes": FUND_CLOSES,
}

# Serial-date columns, which may arrive as a number or as text.
SERIAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "tickets": ("created_at", "resolved_at"),
    "ticket_updates": ("created_at", "resolved_at"),
    "investors": ("created_at",),
    "fund_closes": ("scheduled_close_date",),
}

NUMERIC_SERIAL_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)
