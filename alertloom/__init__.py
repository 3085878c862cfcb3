"""alertloom: a rule-driven event funnel on Spark.

Telemetry events are checked against per-event rules and trailing-window
rules held as data. The resulting alerts are grouped into cases by case
types, cases are closed by policy once their alerts are resolved, and
templated outbound actions run against the cases. Every stage is a
DataFrame transformation, so the same rules can be replayed over history in
batch or run continuously with Structured Streaming.
"""

__version__ = "0.1.0"
