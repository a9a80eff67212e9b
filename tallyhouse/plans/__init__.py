"""Named entry points that run the library's jobs and reports on a recorded election.

A plan takes a Spark session and ``data_dir``, the directory of a ``Recording``, and returns its
result. Plans that write output also take ``out_dir``. Rerunning with the same ``out_dir`` resumes
idempotently; if it is omitted, the plan uses a new directory under ``spark.checkpoint.dir``.

Plans that can be expressed in plain SQL have a DuckDB reference query in ``sql/<plan>.sql``,
which they are tested against.
"""
