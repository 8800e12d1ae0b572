"""Explicit schemas for messages and tables. Input schemas are never inferred."""

# The eight transaction fields in message order: column name -> wire format field name.
WIRE_FIELDS = {
    "transaction_id": "transactionId",
    "account_id": "accountId",
    "customer_id": "customerId",
    "transaction_type": "transactionType",
    "amount": "amount",
    "txn_time": "timestamp",
    "city": "location",
    "pin_status": "pinStatus",
}
TRANSACTION_COLUMNS = tuple(WIRE_FIELDS)

# Branch export files contain every field except the PIN status.
EXPORT_COLUMNS = TRANSACTION_COLUMNS[:-1]

# Assumed when the producer omits the PIN status.
DEFAULT_PIN_STATUS = "SUCCESS"

TRANSACTION_SCHEMA = (
    "transaction_id string, account_id string, customer_id string, transaction_type string, "
    "amount double, txn_time string, city string, pin_status string"
)
ARCHIVED_TRANSACTION_SCHEMA = f"{TRANSACTION_SCHEMA}, arrived_at timestamp"
VALID_TRANSACTION_SCHEMA = f"{TRANSACTION_SCHEMA}, event_time timestamp"

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, partition_no bigint, msg_offset bigint, "
    "broker_time timestamp"
)
MESSAGE_COLUMNS = ("msg_key", "msg_value", "partition_no", "msg_offset", "broker_time")
DECODED_MESSAGE_SCHEMA = f"partition_no bigint, msg_offset bigint, broker_time timestamp, {TRANSACTION_SCHEMA}"

CELL_SCHEMA = (
    "row_key string, cell_family string, cell_qualifier string, cell_value string"
)

# Evidence columns for all four rules. An alert populates its rule's columns; the rest are null.
EVIDENCE_SCHEMA = (
    "txn_time string, transaction_id string, customer_id string, transaction_type string, "
    "amount double, city string, pin_status string, withdrawal_count bigint, "
    "total_amount double, city_count bigint, cities array<string>, failed_pin_attempts bigint"
)
ALERT_SCHEMA = (
    f"account_id string, reason string, alert_time timestamp, {EVIDENCE_SCHEMA}"
)

# Schemas of the tables in a data folder. Each table is stored as <name>.parquet.
TABLE_SCHEMAS = {
    "bank_transactions": ARCHIVED_TRANSACTION_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "pending_alerts": (
        "put_no bigint, batch_id bigint, reason string, account_id string, "
        f"window_start timestamp, {EVIDENCE_SCHEMA}"
    ),
    "alert_cells": CELL_SCHEMA,
    "fraud_verdicts": "transaction_id string, is_fraud boolean",
    "city_sites": "city string, area string, latitude double, longitude double",
    "rule_settings": (
        "setting_id bigint, max_amount double, max_withdrawals bigint, max_cities bigint, "
        "max_failed_pins bigint, window_seconds bigint"
    ),
}
