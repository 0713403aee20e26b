"""Structured Streaming jobs that update tables as exports, tickets and model replies arrive.

Tickets can arrive a year late and must still be counted, so no job sets a watermark. Writes are
idempotent, so a micro-batch can be safely replayed after a failure. Micro-batches only append;
superseded rows are resolved on read and when small commits are compacted.
"""
