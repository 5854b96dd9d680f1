"""tessera: weather, sales and message analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  -- column expressions (text parsing, tokenizing, JSON wire form).
* ``operators``  -- reusable DataFrame transforms (parsing rules, top-k per group,
  prefix scans).
* ``sources``    -- typed table loading, text and TSV files, message log transport.
* ``plans``      -- the batch jobs, one function per report, each taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming``  -- Structured Streaming jobs with checkpointed, restartable sinks.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
