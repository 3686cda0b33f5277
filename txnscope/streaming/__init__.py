"""Structured Streaming jobs over the transaction event stream.

Input is a landing folder of Parquet files with the event log's columns
(log_offset, ingest_file, arrival_time, payload), one file per arrival
minute, landed in arrival order. Every job reads it with a declared schema,
by default one file per trigger, validates payloads with the same rules as
the batch jobs, keeps state and progress in a checkpoint folder and writes
to sinks that survive a restart without duplicates.
"""
