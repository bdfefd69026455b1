"""callboard: sales-performance reporting for a telemarketing staff, built on Spark DataFrames.

The library reads three inputs (call counts per employee, staff profiles and sales records),
joins them and produces department and sales reports. Every report is a lazy DataFrame made of
Spark built-ins, so Catalyst plans it and the same code runs on a laptop or a cluster.

Subpackages:

- ``functions``: column expressions (amount parsing, zip codes, ratios, labels).
- ``operators``: reusable DataFrame-to-DataFrame steps (filters, joins, grouping, ranking).
- ``sources``: table loading, CSV reading and single-file CSV writing, raw line parsing.
- ``plans``: the reports themselves, data checks and approximate summaries.
- ``streaming``: the sales reports kept current while sales arrive as a stream.
- ``jobs``: whole runs that read input files and write report folders.
"""

__version__ = "0.1.0"
