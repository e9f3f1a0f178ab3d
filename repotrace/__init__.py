"""repotrace: where funded research is deposited, computed as Spark DataFrame jobs.

The package links a funder's grants to the works they produced, the URLs and persistent
identifiers of those works and the repositories that host them; measures coverage and
repository usage per evaluation panel and domain; classifies and ranks registry repositories
into a catalogue; and matches DOIs against an open-access snapshot.

Every public function takes and returns DataFrames (or takes a SparkSession and paths), so
Catalyst sees one lazy plan per job. Modules:

- ``sources``: declared schemas and readers for the raw extracts, CSV, JSON and workbook
  formats, and the Spark catalog.
- ``functions``: column expressions (URL host, labels, list tests with R-like NULL rules).
- ``operators``: reusable relational building blocks (null-safe joins, exact and approximate
  distinct counts, top-n with ties, connected components, chain following).
- ``plans``: the data products, grouped by subject.
- ``streaming``: incremental versions of the URL and link counts on Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
