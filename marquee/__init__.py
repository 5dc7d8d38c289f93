"""marquee: ranking and enrichment of rated catalogs on Spark.

The package scores catalog items by rating weighted by relative popularity,
picks the best ones, attaches their most credited people and alternative
names, and exports the report.  Around that core it offers audits of the
catalog tables, grouped rankings, ingest of compressed dumps and of a daily
ratings feed, graph analyses of the credit network and approximate sketches.

Every public function builds a lazy DataFrame plan; nothing runs until the
caller triggers an action, except where a function's job is to write a table.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
