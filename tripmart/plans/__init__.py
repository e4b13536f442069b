"""The trip warehouse itself: staging, enrichment, dimensions and the fact,
the reports over the star schema, the declared test suite, incremental and
partitioned fact maintenance, and impact analysis of source changes."""
