"""DataFrame operators: window assignment, per-key sequences, ordering and watermarks."""
