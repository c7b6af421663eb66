"""Structured Streaming queries that update tables incrementally as trip files arrive.

None of them uses a watermark. Meters report up to twelve days late and faulty clocks produce
timestamps years in the future, so any watermark would drop valid trips. Without one, Spark's state
store could never evict a row and would only duplicate the target table. The table itself therefore
serves as the state: each micro-batch is aggregated and merged into it.
"""
