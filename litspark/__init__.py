"""litspark: bibliographic article analytics on Apache Spark.

The library turns delivered article records (a table of nested rows, or landed
XML files) into three normalised tables -- ``pub_info``, ``authors`` and
``keywords`` -- keeps them current as new deliveries arrive, and reports on them:
publications by month and country, leading authors and keywords, search hits,
delivery audits, co-authorship graphs and near-duplicate detection.

Layout:

* ``functions``  -- column expressions (date parsing, names, tokens).
* ``sources``    -- readers for the article table, XML files and the old store.
* ``operators``  -- DataFrame-to-DataFrame transforms (versions, validation,
  normalisation, search, reports, graphs, sketches).
* ``plans``      -- runnable jobs taking ``(spark, table_dir)``; the store they write.
* ``streaming``  -- Structured Streaming ingest that keeps the store current.
"""

__version__ = "0.1.0"
