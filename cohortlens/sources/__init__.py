"""Sources and sinks: Parquet tables, typed CSV cohort files, the versioned
dataset store, parameter tables, results tables and JDBC."""
