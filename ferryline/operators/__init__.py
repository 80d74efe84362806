"""DataFrame-to-DataFrame operators: routing, reconciliation, metering and audits."""
