"""Structured Streaming jobs.

Late readings are always processed, so no job uses a watermark. Unbounded state is therefore
kept in stored tables, from which a micro-batch reads only the affected date partitions.
Spark's state store holds only state that is bounded by the size of the network.
"""
