"""Job orchestration: the shared run context, the daily pipeline, and ad hoc runs over a directory of feeds."""
