"""Structured Streaming jobs over landing folders.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and started again without reprocessing or losing input. Output goes
either to Spark's exactly-once file sink or, for jobs that rewrite a small
snapshot, to one folder per micro-batch that is written once and never
replaced.
"""
