"""Jobs over the pupil risk tables: each function takes a session and the
folder holding the tables and returns the job's result as a DataFrame."""
