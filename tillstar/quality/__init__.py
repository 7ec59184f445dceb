"""Data quality audits that report issues so they can be fixed at the source."""
