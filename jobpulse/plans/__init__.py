"""Complete jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds one Parquet dataset per table (``log_tracking.parquet``,
``tracking_messages.parquet``, ``job.parquet``, ``master_publisher.parquet``,
``hourly_facts.parquet``).  Parameters have defaults so every job can run as is.
"""
