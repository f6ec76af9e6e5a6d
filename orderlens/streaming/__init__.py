"""Structured Streaming versions of the running reports.

Every stream keeps its progress and state in a checkpoint folder, so a stopped query resumes
where it left off. Results are published so that replaying a batch after a failure never
counts it twice:

* aggregates keep Spark's checkpointed state and publish the full result of each batch into
  a folder named after the batch id (a replay rewrites the same folder);
* row outputs use the file sink, whose commit log makes every batch appear exactly once;
* keyed tables are upserted from update-mode rows, which carry full values, not increments,
  rewriting only the hash buckets a batch touches.
"""
