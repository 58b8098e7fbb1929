"""churnlens: subscription churn analytics on Spark.

The package takes five staged feeds of a subscription business (accounts,
subscriptions, churn events, support tickets and feature usage) through a typed
raw layer, a standardised clean layer, a star schema and two Customer 360
tables, and answers the retention and churn-driver questions that read them.

Every operator is a function from DataFrames to a DataFrame built from native
Spark expressions, so Catalyst can prune, push down and plan the work.  Every
operator that depends on "today" takes an explicit ``as_of`` date instead of
reading the clock, so results are reproducible.
"""

from churnlens.settings import DEFAULT_AS_OF, DEFAULT_CALENDAR, DEFAULT_LOADED_AT

__all__ = ["DEFAULT_AS_OF", "DEFAULT_CALENDAR", "DEFAULT_LOADED_AT"]
