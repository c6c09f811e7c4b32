"""Structured Streaming versions of the landing and incremental jobs.

Each stream hands every micro-batch to the same batch job through
``foreachBatch`` under a fresh load id.  A micro-batch replayed after a
restart finds its rows already stored (known hashes, or dates at or below
the stored maximum) and adds nothing; nothing stored is deleted.
"""
