"""Reports and audits over the ingested data."""
