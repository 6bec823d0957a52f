"""statline: sports-statistics feeds turned into warehouse tables with Spark.

The package reads landed feed responses (JSON payloads, CSV-derived pitch
lines, report files and their extracted page text), flattens them into
player-level tables, reconciles parsed box scores with their printed totals,
loads the results with re-runnable appends and dated snapshots, and answers
leaderboard, trend and data-quality questions over them.

Layout:
    functions/  column expressions (text cleanup, number parsing, JSON helpers)
    sources/    readers for landed tables, payload validation, file checks
    operators/  DataFrame -> DataFrame building blocks (flatten, parse, load)
    plans/      end-to-end jobs that read a folder of tables and return results
    streaming/  Structured Streaming versions of the incremental loads
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
