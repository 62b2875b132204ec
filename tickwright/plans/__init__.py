"""Jobs that write: incremental and full loads, reloads, mart rebuilds and the scheduled refresh."""
