"""Reading snapshot history, raw exports, lookups and dump listings; writing results."""
