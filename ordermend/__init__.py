"""ordermend: audit, repair, verify and report on messy all-text order exports with Spark.

The package turns a flat "export to CSV" of web-shop order lines, where every field is text
and many are wrong, into typed clean lines, a reject list with one reason per row and a
cell-level change log, then proves the result and reports revenue.

Layout:

* ``functions`` - column expressions (parsers, normalizers, exact rounding) used everywhere.
* ``sources``   - readers for the export, the product master and delivered CSV text, and the
  versioned table store that jobs write to.
* ``operators`` - ``DataFrame -> DataFrame`` steps: copy numbering, standardization, cleanup,
  audit, verification, reports, diagnostics and synthetic export generation.
* ``plans``     - whole jobs that read input tables from a folder and wire operators together.
* ``streaming`` - Structured Streaming versions of the audit, load, cleanup and monthly jobs.
"""

__version__ = "0.1.0"
