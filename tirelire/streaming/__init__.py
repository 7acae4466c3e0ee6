"""Structured Streaming versions of the change jobs.

Each stream reads a table folder as it grows, processes every micro-batch with
the same DataFrame operators as the batch jobs, and records its progress in a
checkpoint, so a stopped stream resumes where it was without losing or
repeating input. There is no watermark anywhere: a late message or command
still applies, and the highest ``seq`` decides, whatever batch it arrives in.
"""
