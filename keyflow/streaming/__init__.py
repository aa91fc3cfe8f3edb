"""Continuous forms of the jobs, on Structured Streaming.

Logs are read as streams from folders of ordered segments (the stand-in for a
topic, see :mod:`keyflow.streaming.sources`); a Kafka topic with the same
envelope can be used instead.  Jobs keep their state in checkpoints or in
versioned tables written per micro-batch, so a restarted query neither loses
nor repeats output.
"""
