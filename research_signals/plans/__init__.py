"""Jobs that write tables: ingestion, the document build, the subsets and the
refresh that chains them. Each job writes, then reads back what it wrote, so a
later stage always starts from stored rows rather than re-running the plan."""
