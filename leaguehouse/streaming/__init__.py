"""Structured Streaming versions of ingestion and live reports."""

# Size of the files that a micro-batch takes at most. The number of batches, each of which
# writes or publishes a result, then does not grow with the number of files.
BATCH_BYTES = 1024**3
