"""The pipeline's batch jobs: ingest, process, aggregate, and one run of all
three with a single run time."""
