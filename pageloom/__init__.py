"""pageloom: Spark jobs that turn stored web pages into tables, features, models and metrics.

Modules:
  sources    - declared-schema readers for the raw tables and file sinks (JSON lines, CSV, Avro, libsvm)
  functions  - Column helpers (ids, text cleaning, words, keyed uniforms, URL parts)
  operators  - DataFrame -> DataFrame building blocks (HTML parse pass, records, labels, features,
               sampling, metrics, links, portal scraping, digit vectors, training logs, models)
  plans      - one job per named query, taking (spark, data_dir) and returning a DataFrame
  streaming  - Structured Streaming versions of the ingest, scoring and training-log jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
