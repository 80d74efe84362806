"""Column-level building blocks shared by the operators."""

from ferryline.functions.avro import MESSAGE_SCHEMA, RecordSchema, decodable, decode_payload, field_text
from ferryline.functions.text import (
    is_all_digits,
    is_legal_topic_name,
    status_line,
    topic_name,
    utc_text,
    utf8_text,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "RecordSchema",
    "decodable",
    "decode_payload",
    "field_text",
    "is_all_digits",
    "is_legal_topic_name",
    "status_line",
    "topic_name",
    "utc_text",
    "utf8_text",
]
