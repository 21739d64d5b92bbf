"""Schemas shared by all contracts."""

MESSAGES = "key string, value string"

# One row per delivery of a message to a consumer. `delivery_id` is unique; the broker position is not.
DELIVERIES = (
    "delivery_id bigint, partition_key string, body binary, partition_id string, partition_context string, "
    "sequence_number bigint, broker_offset string, enqueued_time timestamp"
)

QUARANTINE = (
    "delivery_id bigint, reason string, partition_id string, sequence_number bigint, broker_offset string, "
    "enqueued_time timestamp, partition_key string, body binary"
)

# All objects in an audit store, including unrelated files.
AUDIT_OBJECTS = "audit_path string, body string, created_at timestamp"
AUDIT_LISTING = "audit_path string, listed_at timestamp"

TELEMETRY = "time_generated timestamp, event_name string, props map<string,string>"

# Telemetry from this library's receiver also includes the delivery ID and audit path.
TRACED_TELEMETRY = f"{TELEMETRY}, delivery_id bigint, audit_path string"

REPLAY_REQUESTS = "replay_id bigint, started_at timestamp, event_id string"
RESTARTS = "restart_id bigint, stopped_at timestamp, restarted_at timestamp"
