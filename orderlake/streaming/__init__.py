"""Structured Streaming jobs over the live order topic and prediction requests.

Every sink is written through ``foreachBatch`` into a folder keyed by the batch
id: a retried batch overwrites exactly its own output, and the checkpoint
records which batches are done, so a stop and restart neither loses nor repeats
rows."""
