"""Fleet operations analytics on the report archive: rides, batteries, docks and trackers."""
