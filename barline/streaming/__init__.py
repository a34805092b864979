"""Structured Streaming jobs over landed tables read as streams.

Each job checkpoints its progress under a state folder, so a restart resumes
after the last committed micro-batch. Every sink write is idempotent, so a
micro-batch re-run after a failure leaves the same result. The tick job
upserts whole bar values into date partitions. The pull and alert jobs
write under the micro-batch id, replacing that batch's earlier output.
Nothing is lost and nothing counts twice.
"""
