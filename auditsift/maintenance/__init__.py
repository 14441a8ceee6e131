"""Table maintenance: validation, compaction, late-arriving data merges, retention and baselines."""
