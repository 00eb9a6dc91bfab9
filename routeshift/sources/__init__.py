"""Readers and writers for feeds, correction sheets, ward boundaries, file deliveries and published tables."""
