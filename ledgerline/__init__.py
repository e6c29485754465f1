"""ledgerline: Spark jobs for partitioned record logs and the tables they feed.

The package reads a record log (topic, partition, offset, key, value, timestamp)
together with consumer-group metadata and commit history, and answers the
questions an operator of such a log asks every day: where does each group
stand, how far behind is it, which records are malformed or misrouted, how do
we hand a stream from one job to another at known offsets. It also loads and
audits an append-only trips table and computes throughput, latency and scaling
statistics over stream benchmark runs.

Layout:

* ``sources``   - explicit schemas and readers for every input table, batch
  and streaming.
* ``functions`` - column expressions (UTF-8 repair, JSON rewrites, key hashes,
  position-list parsing) that keep work inside the JVM.
* ``operators`` - DataFrame -> DataFrame building blocks grouped by domain.
* ``streaming`` - Structured Streaming jobs with checkpoints.
* ``plans``     - named jobs: read a data folder, compose operators, return a
  DataFrame.
"""

__version__ = "0.1.0"
