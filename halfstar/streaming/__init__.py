"""Structured Streaming jobs for the live rating feed, scoring requests and incoming text files.

Each job stores its checkpoint and output tables in ``output_dir``. By default it processes all available data, stops
and returns its result; rerun it with the same directory to resume from the checkpoint. When ``every`` is set to a
trigger interval such as ``"1 minute"``, it keeps running instead, and its tables can be read at any time.

Running totals and latest records are kept in Spark's state store, so the cost of a batch depends on the keys it
updates. Small results are rewritten in full after each batch. For large results, each batch appends only the changed
rows, tagged with its ``batch_no``.

``results_sql`` provides DuckDB reference queries for the final results, which the tests compare against.
"""
