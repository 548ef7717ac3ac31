"""Generic DataFrame operators: latest-wins deduplication, unpivots, windows, upserts and checks."""
