"""cairn: analysis workflows over tables and text, built on Spark DataFrames.

The package is organised by layer:

- ``sources``   readers and writers: raw observation lines, CSV, corpora, tables.
- ``functions`` column-level helpers (parsing, tokenizing, activations, t tails).
- ``operators`` DataFrame-in / DataFrame-out building blocks (cleaning, statistics,
  sampling, features, text, linear models, neighbours, clustering, metrics).
- ``plans``     end-to-end jobs over named tables, one module per subject area.
- ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
