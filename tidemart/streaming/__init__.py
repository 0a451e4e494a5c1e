"""Continuously running forms of the warehouse jobs (Structured Streaming).

Each streaming job takes a streaming DataFrame of its input topic, so the
same code runs on a Kafka source in production and on a file source over
landed topic segments in tests. Runs are checkpointed and resume after a stop.
"""
