"""Structured Streaming jobs: ingest and running summaries over tables that grow by new files.

Every job takes the source folder, an output folder and a checkpoint folder. Progress lives in
the checkpoint, so stopping a job and starting it again with the same folders resumes where it
stopped: each source file is read in exactly one micro-batch, and outputs are written so that a
replayed micro-batch replaces its own earlier attempt instead of adding to it.
"""
