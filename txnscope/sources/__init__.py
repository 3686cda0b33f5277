"""Declared schemas, table readers, event-log validation and sinks."""
