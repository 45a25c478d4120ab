"""chartlake: daily music-chart analytics on Apache Spark.

The library reads raw chart rows (zipped or plain CSV, or the Parquet tables
they are loaded into), cleans and types them, stores them as a fact table
partitioned by chart day and clustered by region, and computes reports over
them: number-one counts, streaks, stream totals, data-quality checks, feed
restatements and streaming aggregates.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own relational operators, so Catalyst plans, prunes and pushes down as usual.
Jobs in :mod:`chartlake.plans` compose them with I/O at the edges.
"""

__version__ = "0.1.0"
