"""Structured Streaming jobs: the same operators as the batch jobs, run continuously.

Each sink writes through ``foreachBatch`` a folder per micro-batch, after an anti-join with the keys
stored so far (only those blocks of keys that the batch touches are read).
A replayed micro-batch after a failure, or a replayed topic
record, therefore adds no duplicate rows; a sink error fails the batch.
"""
