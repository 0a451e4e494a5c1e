"""The warehouse jobs. Each public job takes ``(spark, folder)``, where the
folder holds the raw input tables, and returns the job's result DataFrame.
Writing results to topics or tables is done by ``tidemart.sources.sinks``."""
