"""Topic logs, consumer commits, job configurations, probes and sinks."""

from ferryline.sources.topics import (
    LOG_SCHEMA,
    read_log,
    read_targets,
    records_once,
    scan_topic,
    write_topics,
)
from ferryline.sources.tables import (
    COMMIT_SCHEMA,
    CONFIG_SCHEMA,
    PROBE_SCHEMA,
    probes_once,
    read_commits,
    read_configs,
    read_probes,
    table_path,
)

__all__ = [
    "COMMIT_SCHEMA",
    "CONFIG_SCHEMA",
    "LOG_SCHEMA",
    "PROBE_SCHEMA",
    "probes_once",
    "read_commits",
    "read_configs",
    "read_log",
    "read_probes",
    "read_targets",
    "records_once",
    "scan_topic",
    "table_path",
    "write_topics",
]
