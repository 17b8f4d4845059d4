"""silbato: a Spark-native pipeline that profiles football referees from stored match pages.

Stored HTTP responses are landed into a raw log, reduced to a current snapshot,
unnested into typed match headers, events and commentary, modelled as
dimensions and facts, and summarised into referee rankings, breakdowns and
data-quality reports. Every step is a DataFrame function, so Catalyst plans
the whole path and Spark distributes it.
"""

__all__ = ["feed"]
