"""Structured Streaming jobs that keep curated tables current as feeds arrive.

Every micro-batch is merged with ``foreachBatch`` into a Parquet table by rewriting
only the partitions the batch touches. Each merge is a pure function of the table's
current rows and the batch (latest version wins, copies collapse), so replaying a
batch after a failure, or restarting from the checkpoint, leaves the same table.
"""
