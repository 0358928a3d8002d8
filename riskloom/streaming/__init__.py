"""Structured Streaming jobs.

Each job processes all available input, updates its output tables and returns the main one.
Rerunning with the same ``output_dir`` resumes from the checkpoint. If ``interval`` is set, the job
runs indefinitely instead of returning.
"""
