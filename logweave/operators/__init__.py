"""DataFrame -> DataFrame stages of the ingest job and the monitoring jobs."""
