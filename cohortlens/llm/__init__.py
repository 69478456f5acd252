"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames, works on whole texts and keeps
whatever it writes under the session's ``spark.checkpoint.dir``.
"""
