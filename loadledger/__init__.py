"""loadledger: funding reconciliation for university enrolment load, on Spark.

The package prices enrolment load (EFTSL) against a government rate card,
publishes a validated star schema, reconciles the calculated Commonwealth
funding with the government's funding statement, and trains and explains
classifiers for reviewed discrepancies.  Every job is a lazy DataFrame plan
(or an MLlib pipeline, or a Structured Streaming query) so that Catalyst plans
the scans, joins and shuffles.

Layout:

* ``functions``  column expressions (white space, codes, money, display text)
* ``sources``    table readers, CSV folders, workbook ingestion, warehouse loads
* ``operators``  DataFrame -> DataFrame steps (cleaning, matching, pricing,
  star schema, checks, reconciliation, reports, profiling)
* ``ml``         training set, exact stratified split, encoders, models,
  metrics, tree attributions, tuning
* ``streaming``  incremental ingestion, statement upserts, live reconciliation
* ``plans``      the named jobs, each a function of (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
