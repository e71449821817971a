"""Declared schemas of the bank tables.

Every reader uses these instead of inferring types, so a file with a drifted
type fails at read time rather than deep inside a job.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
RATE = DecimalType(18, 8)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("account_id", LongType()),
    ("account_no", StringType()),
    ("balance_account", StringType()),
    ("chapter", IntegerType()),
    ("name", StringType()),
    ("opened_date", DateType()),
    ("closed_date", DateType()),
)

POSTINGS = _schema(
    ("posting_id", LongType()),
    ("document_id", LongType()),
    ("account_no", StringType()),
    ("chapter", IntegerType()),
    ("posting_date", DateType()),
    ("amount", MONEY),
    ("recorded_at", TimestampNTZType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("payer_id", LongType()),
    ("receiver_id", LongType()),
    ("payer_account", StringType()),
    ("receiver_account", StringType()),
    ("value_date", DateType()),
    ("amount", MONEY),
    ("currency", StringType()),
)

PAYMENT_TEXTS = _schema(
    ("payment_id", LongType()),
    ("ground", StringType()),
)

OPERATIONS = _schema(
    ("operation_id", LongType()),
    ("document_key", StringType()),
    ("doc_kind", IntegerType()),
    ("oper_date", DateType()),
)

OPERATION_STATUSES = _schema(
    ("operation_id", LongType()),
    ("status_kind", IntegerType()),
    ("status_value", IntegerType()),
)

OBJECT_CODES = _schema(
    ("object_id", LongType()),
    ("object_type", IntegerType()),
    ("code_kind", IntegerType()),
    ("code", StringType()),
)

OBJECT_CATEGORIES = _schema(
    ("object_type", IntegerType()),
    ("object_key", StringType()),
    ("group_id", IntegerType()),
    ("attr_id", IntegerType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("general_flag", StringType()),
    ("sys_date", DateType()),
    ("sys_time", TimestampNTZType()),
)

NOTES = _schema(
    ("note_id", LongType()),
    ("object_type", IntegerType()),
    ("object_key", StringType()),
    ("note_kind", IntegerType()),
    ("payload", BinaryType()),
)

NOTE_COMMANDS = _schema(
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("op", IntegerType()),
    ("object_type", IntegerType()),
    ("object_key", StringType()),
    ("note_kind", IntegerType()),
    ("note_value", StringType()),
)

STEP_REQUESTS = _schema(
    ("seq", LongType()),
    ("session_id", LongType()),
    ("payment_id", LongType()),
    ("doc_kind", IntegerType()),
    ("pack_mode", IntegerType()),
    ("requested_at", TimestampNTZType()),
)

TRANSFER_ORDER_REQUESTS = _schema(
    ("seq", LongType()),
    ("order_number", LongType()),
    ("notify_number", LongType()),
    ("order_date", DateType()),
    ("sell_sum", MONEY),
    ("sell_account", StringType()),
    ("sell_rate", RATE),
    ("sell_scale", IntegerType()),
    ("sell_bank_code", StringType()),
    ("transfer_sum", MONEY),
    ("transfer_account", StringType()),
)

TABLES = {
    "accounts": ACCOUNTS,
    "postings": POSTINGS,
    "payments": PAYMENTS,
    "payment_texts": PAYMENT_TEXTS,
    "operations": OPERATIONS,
    "operation_statuses": OPERATION_STATUSES,
    "object_codes": OBJECT_CODES,
    "object_categories": OBJECT_CATEGORIES,
    "notes": NOTES,
    "note_commands": NOTE_COMMANDS,
    "step_requests": STEP_REQUESTS,
    "transfer_order_requests": TRANSFER_ORDER_REQUESTS,
}
