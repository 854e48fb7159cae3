"""canopy: apply business rules to hierarchical records on Spark.

Flat rows are nested into entities (for example policies holding members
holding coverages), mapped onto records, run through groups of declarative
rules expressed as Spark column expressions, and flattened back into
extracts. Every step is a DataFrame transformation, so Catalyst plans it and
the cluster runs it.
"""

__version__ = "0.1.0"
