"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Late changes must never be dropped, so state is never evicted. State that only accumulates, such as
the IDs seen so far, is a streaming aggregate in Spark's state store. State that a late change can
revise, such as a film's row or history, is a warehouse table that each micro-batch merges into.
"""
