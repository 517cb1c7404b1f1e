"""kwatera: a Spark-native engine for real-estate offer data.

It turns landed offer documents and stored portal pages into one clean
listings table (normalise, fill gaps, upsert with stable ids, flag
fuzzy duplicates without dropping rows) and answers filtered searches over
that table, one at a time or as batch joins of many stored searches.

Layout:
    functions/  Column -> Column expressions (parsing, text folding, keys, display)
    sources/    readers and writers (landed documents, stored pages, snapshots)
    operators/  DataFrame -> DataFrame operators (search, dedupe, upsert, enrich, ...)
    plans/      whole jobs that chain operators over named input tables
    streaming/  Structured Streaming variants of the load and alert jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
