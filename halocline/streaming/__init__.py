"""Streaming jobs that incrementally update warehouse tables.

Each job processes all available input and returns its result. With ``follow``, it runs continuously
and polls for new input every 30 seconds. When restarted with the same ``output_dir``, it resumes from
its checkpoint. No job uses a watermark, so late rows are never dropped.
"""
