"""Structured Streaming versions of the change-driven rules.

Each stream reads its feed with the declared schema, keeps progress in a
checkpoint, and writes to an exactly-once sink, so a restart after a stop
resumes without loss or duplicates. On the same ordered input each stream's
final result equals its batch twin.
"""
