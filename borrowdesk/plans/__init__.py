"""Jobs that write outputs: the daily batch and its stages, publishing, database loads and incremental updates."""
