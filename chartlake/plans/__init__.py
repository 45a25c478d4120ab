"""Jobs: ingest archives, load the fact table, compute and save reports, run all in order."""
