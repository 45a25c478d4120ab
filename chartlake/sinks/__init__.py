"""Writers: staged CSV chunks, the day-partitioned fact table and report tables."""
