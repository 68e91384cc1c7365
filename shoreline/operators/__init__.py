"""DataFrame-to-DataFrame operators: staging, curation, serving and analysis."""
