"""Structured Streaming forms of ingestion, scoring and monitoring.

Sinks are ``foreachBatch`` functions that write each micro-batch's output into
its own ``batch_id=<n>`` folder. A batch replayed after a failure overwrites
exactly its own folder, so output is applied once; the query checkpoint (in a
shared folder) records progress and operator state across restarts.
"""
