"""Structured Streaming jobs: incoming cohort files and score deliveries.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes
where it stopped, and writes its results per micro-batch in a way that a
replayed micro-batch replaces instead of adding to.
"""
