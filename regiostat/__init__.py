"""regiostat: cleaning and analysing regional statistics on Spark.

The package turns four untidy administrative inputs (employment facts, an
activity catalogue, a school registry and census report grids) into a small
relational model of provinces, departments, activities, employment,
population and schools, and answers reports over that model.

Layout:

- ``functions``: column expressions (text folding, numeric parsing, ratios).
- ``operators``: domain-free DataFrame operators (filters, joins, aggregates,
  windows, reshaping, ordering, key checks, report flattening).
- ``sources``: readers for the raw inputs (Parquet tables, CSV with or without
  a preamble, workbooks, raw registry lines) and the CSV sink.
- ``plans``: the model build, the reports, the key checks and the suite that
  runs them all over one build.
- ``streaming``: the registry parser applied to a stream of registry lines.
"""

from regiostat.config import ModelConfig

__all__ = ["ModelConfig"]
