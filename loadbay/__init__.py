"""loadbay: load change feeds into typed business tables with Spark.

A feed is delimited text, one requested change per line. A load job maps the
text to typed entity fields, resolves references with lookup joins, checks
required fields, keeps rows that cannot load yet for a counted retry in a
later run, and applies the rest to a target table as inserts, updates and
deletes. Every operator is a DataFrame -> DataFrame (or Column -> Column)
function built from Spark's own expressions, so Catalyst plans, prunes and
pushes down the whole flow.
"""

__version__ = "0.1.0"
