"""Structured Streaming jobs over the message log and the landing zone.

Every job writes through ``foreachBatch`` into one folder per micro-batch id, overwriting
that folder if the batch is replayed after a failure. Together with Spark's checkpointed
source offsets this makes each job exactly-once: a restart neither loses nor repeats rows.
"""
