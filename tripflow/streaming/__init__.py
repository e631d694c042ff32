"""Structured Streaming versions of the ingest, monitoring and scoring jobs.

Trip lines arrive as files in a landing folder.  Every query keeps its
progress in a checkpoint under the shared work folder and writes its output
per micro-batch into a ``batch_id=N`` partition with overwrite, so a batch
replayed after a failure replaces its own earlier attempt: no batch is lost
or written twice.
"""
