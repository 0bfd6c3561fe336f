"""Build and publish a postal-code (CEP) address dimension with Spark.

Six address-directory tables (streets, localities, neighbourhoods, community
mailboxes, large mail recipients and postal operating units) are enriched,
merged with street codes taking precedence, de-duplicated, given a salted
street token and published as ``;`` files or as a fully refreshed table.

Subpackages:

- ``functions``: column expressions (text folding, labels, line rendering,
  the salted street token).
- ``operators``: generic DataFrame operators (lookups, anti joins,
  de-duplication, ranking, audits).
- ``sources``: readers and writers (declared-schema scans, type
  conformance, ``;`` files, a versioned table folder).
- ``plans``: the postal jobs built from those pieces.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
