"""DataFrame-to-DataFrame operators: rollups, validation, incremental
bookkeeping and data-quality checks. I/O stays at the edges, so batch jobs
and streaming micro-batches share them."""
