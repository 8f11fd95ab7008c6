"""Data quality checks that gate each layer, record quarantine, and audits for diagnosing failures."""
