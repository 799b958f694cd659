"""Domain pipelines and reports composed from the generic operators."""
