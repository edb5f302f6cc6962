"""Spark jobs that load, clean and analyse police incident reports.

Sub-packages:

* ``blotter.functions`` - column expressions that clean text into typed values;
* ``blotter.operators`` - DataFrame operators: projections, filters, gates,
  exact and approximate aggregates, missing-value handling;
* ``blotter.sources`` - readers and writers for exports, archives and tables;
* ``blotter.plans`` - whole jobs: normalization, loads, backfills, merges,
  feed audits, dashboard analytics and models;
* ``blotter.streaming`` - the same loads as Structured Streaming jobs;
* ``blotter.jobs`` - each job bound to a data folder, as ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
