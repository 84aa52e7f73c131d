"""DataFrame-to-DataFrame operators over ticks, change tables and rate messages."""
