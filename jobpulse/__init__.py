"""jobpulse: Spark jobs for the click log of a job-advertising site.

The package turns a raw tracking log (one row per stored click, conversion or
application event, identified by a time-based UUID) into hourly funnel facts per
job, publisher, campaign and group, loads them incrementally into a warehouse,
ingests the event topic as a stream and reports on traffic and data quality.

Layout:
    functions/  Column -> Column building blocks (UUID event time, text parsing).
    operators/  DataFrame -> DataFrame transformations (funnel, facts, reports).
    sources/    Readers and writers for the log, topic, dimensions and warehouse.
    streaming/  Structured Streaming jobs over the event topic.
    plans/      Complete jobs: read tables from a folder, run, return a DataFrame.
"""

__version__ = "0.1.0"
