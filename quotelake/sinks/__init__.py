"""Writers: keyed tables with upsert semantics, topics and landing files."""
