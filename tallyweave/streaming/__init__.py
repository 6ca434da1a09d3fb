"""Streaming jobs that process new data incrementally.

Each ``run`` processes all available data and then stops, so it can be scheduled or triggered by an
event. Checkpoints are stored next to the job's tables, so a later run or a restart after a failure
resumes where the last one ended. No watermark is set, since late data is always accepted.
"""
