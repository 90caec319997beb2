"""Batch jobs that read and write `Warehouse` tables. Each job is safe to rerun."""
