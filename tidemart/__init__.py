"""tidemart: a Spark-native real-time e-commerce warehouse.

The package turns a shop database change log, the app clickstream topic and
word-list files into dimension tables, cleaned fact tables and windowed
summaries. Every job is a composition of DataFrame operators, so the same
code runs as a batch over landed files and, where the job is stateful, as a
Structured Streaming query.

Layout:
    sources/    readers with declared schemas, and sinks
    functions/  column expressions (time, values, change images)
    operators/  DataFrame -> DataFrame building blocks
    plans/      the warehouse jobs (dimensions, facts, summaries, reports)
    streaming/  the continuously running forms of the stateful jobs
"""

__all__ = ["session"]
