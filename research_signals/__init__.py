"""Research signals: a Spark engine that turns landed paper feeds and repository
search results into a cleaned, searchable, topic-tagged document corpus, with
the reports and trend views that sit on top of it.

Every public function takes and returns Spark DataFrames (or a SparkSession and
paths); all work runs as Spark jobs.
"""

__all__ = ["presets", "schemas", "tables", "workspace"]
