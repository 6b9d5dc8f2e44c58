"""Sources and sinks: input tables, CSV documents, reports and incrementally updated tables."""
