"""DataFrame operators: each takes and returns DataFrames (or Columns) and is composed by the jobs
in `refinery.plans` and `refinery.streaming`."""
