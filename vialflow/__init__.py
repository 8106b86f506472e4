"""vialflow: a PySpark pipeline for drug supply-chain and clinical-safety data.

Landed operational files become raw (bronze), conformed (silver) and modelled
(gold) tables, which are then checked, governed and published. Every stage is
a plain function from DataFrames to a DataFrame, so Catalyst plans each job as
a whole and the same code runs on a laptop or a large cluster.

Packages:

* ``functions``  -- column expressions: typing, business rules, date keys.
* ``operators``  -- generic DataFrame operators: conform, star, summaries,
  measures, reports, quality checks, governance.
* ``sources``    -- readers and writers for landed files and landing tables.
* ``streaming``  -- incremental bronze and silver ingestion with checkpoints.
* ``plans``      -- the domain model: entity specs, layer builders, publishing
  and the full refresh run.
* ``jobs``       -- one function per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
