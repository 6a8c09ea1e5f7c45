"""DataFrame operators shared by the pipelines and reports."""
