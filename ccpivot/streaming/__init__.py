"""Structured Streaming versions of the jobs whose input keeps arriving.

Each stream reads a table folder as a file stream, keeps its progress in a
checkpoint under the session's checkpoint folder, and writes every
micro-batch into a folder named by its batch id.  A batch replayed after a
failure overwrites its own folder, so nothing is counted twice; the current
result is a view over the written batches.
"""
