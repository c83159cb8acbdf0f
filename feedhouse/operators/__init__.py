"""DataFrame operators: staging, keyed merges, dense keys, ordered scans,
attribute history and the shared-author graph."""
