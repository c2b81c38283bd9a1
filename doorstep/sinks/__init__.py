"""Output sinks: warehouse tables, incremental batch tables and CSV exports."""
