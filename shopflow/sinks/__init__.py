"""Writers: per-batch output folders, day-partitioned activity tables and the
positions consumers save."""
