"""Structured Streaming jobs: provider answers, model answers and trend files as they arrive.

Each job reads a table folder as a file stream, keeps its progress in a
streaming checkpoint and writes through idempotent steps (keyed upserts
where the greatest ordering wins, or Spark's exactly-once file sink), so a
restart neither loses nor double-applies a batch and the final result does
not depend on arrival order or batch sizes.
"""
