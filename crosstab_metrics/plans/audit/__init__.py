"""Data-quality checks on exports, their deliveries and the master table."""
