"""shopfloor: retail analytics on Spark.

Three families of jobs, all written as DataFrame transformations so that
Catalyst plans them and the work spreads over the cluster:

* sales reporting over order lines (filters, grouped totals, top tens,
  monthly trends, data-quality checks, catalog loading, streaming upkeep);
* product-listing preparation (typing raw CSV text, profiling, median and
  mode imputation, de-duplication, price parsing, derived features, export);
* distribution statistics behind exploratory charts (histograms, kernel
  density curves, scatter multiplicities, box plots), exact and approximate.

Subpackages:

* ``functions``  -- Column -> Column helpers (date parsing, text folding,
  number parsing, missing-value tokens).
* ``sources``    -- readers and writers for the raw tables, CSV files and
  the session catalog.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- the named end-to-end queries, each a function of
  ``(spark, folder)`` that reads the tables and returns a DataFrame.
* ``streaming``  -- Structured Streaming versions of the upkeep jobs.
"""

# Stored results of earlier versions are not used: raise it when a stored table is computed differently.
__version__ = "0.2.0"
