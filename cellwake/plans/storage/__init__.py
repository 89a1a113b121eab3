"""Table maintenance jobs for the feeds: layout, history, small-file compaction and erasure."""
