"""DataFrame-to-DataFrame operators over bars, ticks, replies and files."""
