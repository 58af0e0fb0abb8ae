"""Declared schemas, input readers, stored tracking tables, current-state tables and warehouse reads."""
