"""deskpulse: support-desk analytics on Spark.

Cleans raw help-desk and investment-platform exports, resolves who raised each
ticket from the requester's email, attributes tickets to partner organisations
with a traceable label fallback, counts ticket load before scheduled fund
closes, and checks keys, required columns, allowed values and references.

Everything is DataFrame code: each operator takes and returns DataFrames and
leaves physical planning to Catalyst and adaptive query execution.
"""

from deskpulse.config import Settings

__all__ = ["Settings"]
