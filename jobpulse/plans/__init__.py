"""Query plans: each public function takes (spark, root) and returns a DataFrame.

`root` is a folder holding the input tables as `<name>.parquet`. Parameters such
as the run date are keyword arguments with documented defaults.
"""
