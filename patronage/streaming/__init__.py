"""Structured Streaming jobs that incrementally update tables as orders and changes arrive.

Each job takes a streaming DataFrame and a folder for its tables and checkpoints. A call processes all available
data and returns; the next call with the same folder resumes from the checkpoint. No job sets a watermark, because
orders can arrive months late and must still be included.
"""
