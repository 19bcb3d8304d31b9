"""rostrum: Spark jobs that turn crawled debate pages, a paged motion feed and scraped
rental listings into clean, searchable, bilingual serving tables.

Layout:

- ``sources``   readers with explicit schemas, and table sinks (overwrite, append, upsert)
- ``functions`` column expressions (text cleaning, dates, URLs) and the per-page HTML helper
- ``operators`` DataFrame -> DataFrame building blocks (dedup, ids, fill, search, translate, ...)
- ``plans``     the named jobs and queries built from the operators
- ``streaming`` Structured Streaming versions of the upsert and refresh jobs
"""
