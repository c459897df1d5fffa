"""ledgerlake: Spark jobs for a card bank's relational extract and a health-insurance
marketplace's delimited feeds.

The package migrates relational tables into document collections while standardising
names, phone numbers, addresses and date keys; ingests header-driven delimited feed files
(batch and checkpointed Structured Streaming), setting malformed lines aside with a reason;
and computes grouped counts, rates and rankings as distributed DataFrame queries.

Importing the package has no side effects: every job takes the caller's SparkSession and
the paths it should read and write.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
