"""Structured Streaming versions of the log and text jobs.

Every job reads its table as a file stream, keeps progress and state in a checkpoint
folder, runs until the available input is consumed (``availableNow``) and returns a
batch DataFrame over what it wrote. Restarting with the same output folder resumes from
the checkpoint: input already processed is neither lost nor counted again.
"""
