"""Continuous versions of the loads, as Structured Streaming queries.

Each query reads its source as a stream, applies the same transformation as the batch
job, and writes to a file sink with a checkpoint, so a stopped query resumes where it
left off without losing or repeating rows.
"""
