"""Read and write web pages as WARC 1.1 archives (ISO 28500)."""
