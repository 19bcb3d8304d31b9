"""The named jobs and queries.  Each public job takes ``(spark, base)`` where ``base`` is the
folder holding the raw input tables, and returns a lazy DataFrame (jobs that write tables return
what they wrote, read back from storage)."""
