"""Jobs that read and write tables. Any scheduler can safely retry them after a failure."""
