"""Parse raw cross-tab exports into typed facts."""
