"""DataFrame -> DataFrame operators. Batch jobs and streaming micro-batches share them."""
