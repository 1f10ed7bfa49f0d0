"""dealersync: keep analytical tables of a vehicle-dealer sales lake in step
with their sources on Spark.

Change feeds, master snapshots and catalog tables are extracted to raw
folders, loaded into staging tables, promoted to final tables by full refresh
or composite-key upsert, and reporting views are recomputed on top. Around
that core sit change-feed operators (complete change application, time
travel, snapshot diffs), data-quality checks, sales and staff reports,
Structured Streaming variants of the incremental jobs, and simple models.
"""

__version__ = "0.1.0"
