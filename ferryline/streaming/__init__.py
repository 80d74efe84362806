"""Restartable Structured Streaming versions of the routing, verification and metering jobs."""
