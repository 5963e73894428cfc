"""The billing report: totals by country, Market totals by period and statistics by segment."""
