"""Structured Streaming jobs that incrementally update tables as raw data arrives.

Running totals are kept in Spark's state store, and each micro-batch writes only the changed keys. Rows can
arrive months late and must still be counted, so no watermark is used to evict state. Use the RocksDB state
store, as :func:`shelfledger.session.build_session` does, to keep state off the executor heap.
"""
