"""Read-only data quality checks and reconciliations for the warehouse tables."""
