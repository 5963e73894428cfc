"""Drill-down analyses for the report: additional totals, distributions, outliers and estimates."""
