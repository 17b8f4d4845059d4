"""Plans of the pipeline: the raw snapshot, staging, dimensions, facts, reports,
serving queries, data checks and feed profiles, each a DataFrame function."""
