"""vulnscope: Spark jobs over public vulnerability (CVE) records.

The package turns landed feed pages and CSV shards into one typed record table,
reports damaged or missing input, and answers the searches, rankings, detail
views and profiles that a vulnerability search application needs. Every
operator is a function from DataFrames to DataFrames, built from Spark's own
expressions wherever they suffice, so Catalyst plans and distributes the work.

Subpackages:

* ``functions``  column expressions (timestamps, scores, labels, text matching)
* ``sources``    readers and writers (tables, feed pages, CSV text and files)
* ``operators``  reusable relational steps (search predicates, numbering,
  statistics, versions, profiles, as-of lookups)
* ``plans``      end-to-end jobs composed from the above
* ``streaming``  Structured Streaming versions of the ingest and request jobs
"""

from vulnscope.schema import RECORD_COLUMNS, RECORD_SCHEMA, SHARD_COLUMNS

__all__ = ["RECORD_COLUMNS", "RECORD_SCHEMA", "SHARD_COLUMNS"]
