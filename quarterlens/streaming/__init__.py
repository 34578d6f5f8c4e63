"""Structured Streaming jobs that update tables incrementally as input files arrive.

Each job processes the available data and stops. Rerunning it with the same ``output_dir`` resumes from
its checkpoint. Corrections can arrive years late, so there are no watermarks and late data is never dropped.
"""
