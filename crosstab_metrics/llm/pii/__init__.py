"""PII detection and redaction using gradient-boosted trees over candidate spans.

``base`` defines four strict patterns whose matches are always accepted. In addition, ``candidates``
generates overlapping spans with high recall, ``features`` extracts format and context features,
``boosting`` scores the spans, and ``detector`` selects those above a calibrated threshold.
``examples`` generates synthetic training sentences for use when no labelled data is available.
"""
