"""DataFrame operators. Each takes and returns DataFrames; those that fit or
aggregate take ``by``, the grouping columns, so all cohorts run in one plan."""
