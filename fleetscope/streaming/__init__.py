"""Structured Streaming versions of the batch operators.

Each stream writes through a checkpoint, so a stopped query resumes where it
left off; results land in append-only tables keyed by micro-batch, so a
replayed batch after a failure is recognised and not counted twice.
"""
