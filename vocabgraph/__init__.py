"""vocabgraph: medical vocabulary tables as a labeled property graph, on Spark.

The package reads the relational tables of a vocabulary release (concepts, synonyms,
relationships, the stored ancestry closure and the small reference tables), turns them
into node and edge DataFrames, stores that graph as Parquet tables, exports it as the
CSV files a graph database bulk importer reads, and answers validation and lookup
queries. Every step is a DataFrame job, so it runs the same on one machine or a cluster.

Layout:
    functions/  column expressions (name rules, CSV quoting)
    sources/    readers and writers (Parquet, JDBC, download files, extract CSV,
                bulk import CSV, the versioned graph store)
    operators/  DataFrame -> DataFrame steps (extract, graph, bulk, validate, lookup)
    plans/      end-to-end jobs and one function per named query
"""

__version__ = "0.1.0"
