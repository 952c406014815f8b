"""Readers: stored tables, topic dumps and streams, CSV line files, symbol lists."""
