"""hirelake: job-posting collection and analytics as Spark DataFrame jobs.

Landed feed payloads become typed postings; postings are gated, scored,
deduplicated against stored jobs, enriched and stored; reports, integrity
checks and incremental (streaming) runs work over the stored tables.
Every operator takes and returns DataFrames, so Catalyst plans the whole
chain and the work partitions across a cluster.
"""

__version__ = "0.1.0"
