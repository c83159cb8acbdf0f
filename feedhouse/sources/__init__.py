"""Sources and sinks: input tables, listing pages, CSV increments, the
keyed JSON export and warehouse tables."""
