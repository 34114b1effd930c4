"""Incremental jobs built on Structured Streaming.

Each call processes the input files that have arrived since the last call with the same `output_dir`, and then stops,
so any scheduler can run it. Progress is checkpointed under `output_dir`. All writes are idempotent, so a job
interrupted at any point resumes without losing or duplicating rows.

Input rows can arrive arbitrarily late, so watermarks are opt-in.
"""
