"""Ledger, payment and back-office analytics as Spark DataFrame jobs.

The package is organised as

* ``ledgerlens.schemas``    -- declared schemas of the bank tables;
* ``ledgerlens.sources``    -- readers (batch and stream) and writers;
* ``ledgerlens.functions``  -- column expressions shared by the operators;
* ``ledgerlens.operators``  -- DataFrame -> DataFrame building blocks;
* ``ledgerlens.streaming``  -- Structured Streaming versions of the jobs;
* ``ledgerlens.plans``      -- named jobs that read a folder of tables, run the
  operators with their business parameters and return the result.
"""

__version__ = "0.1.0"
