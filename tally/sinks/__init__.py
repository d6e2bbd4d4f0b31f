"""Writers: sharded text files, per-window text files and job tables."""
