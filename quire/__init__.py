"""quire: Spark-native mining of wide tables of coded survey answers.

The package cleans coded answers against study codebooks, audits a binary
outcome, mines class association rules, fits and cross-validates
class-balanced decision trees, and segments respondents with k-means.  Every
operator takes and returns DataFrames and runs grouped by study, so one job
handles any number of studies at once.

Layout:

* ``functions`` - Column expressions (cleaning, codes, bins, rounding).
* ``sources``   - table readers, the codebook workbook reader, result writers.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - jobs over a folder of tables, composed from operators.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
