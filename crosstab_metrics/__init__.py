"""Billing analytics on Spark: from cross-tab CSV exports to a master table and its reports."""
