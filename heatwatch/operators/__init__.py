"""DataFrame-to-DataFrame operators over readings, alerts, topic records and API calls."""
