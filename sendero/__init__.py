"""sendero: outing planning and place enrichment as Spark DataFrame jobs.

The package turns raw open-data responses, intake submissions, track uploads,
recorded service calls, an audit log and a stage-event stream into curated
tables: place layers (bronze, silver, gold), typed requests, routes, weather
panels, risk flags, kit lists, transport options, place facts, dossiers,
vector search results, a place graph and a verified hash chain.

Every operator is a function from DataFrames to a DataFrame, built from
Spark SQL expressions so Catalyst can prune, push down and plan the work.
"""

__all__ = ["session", "tables"]
