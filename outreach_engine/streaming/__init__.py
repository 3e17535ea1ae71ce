"""Structured Streaming versions of the batch jobs.

Every stream keeps its progress in a checkpoint folder, writes each
micro-batch's output under the batch id (so a replayed batch overwrites its
own output), and ends in the same state as the batch job over all input.
"""
