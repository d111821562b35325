"""Row-level rules and formulas. Each takes columns and returns a column; none runs a job."""
